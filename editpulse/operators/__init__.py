"""DataFrame-to-DataFrame operators: sessions, interval merging, contents, selection, lateness."""
