"""Sessions that a stream must emit, in plain Python, and those that late edits may change."""

from __future__ import annotations

from collections import defaultdict

GAP, DELAY = 3_600_000, 1000


def expected_sessions(edits):
    """Sessions of ``(seq, user, t, bytes)`` rows in order of arrival, and the final watermark.

    Each session is ``user, start, last edit, count, bytes, certain``.  A session is not
    certain if one of its edits came when the watermark had already passed the end of the
    stretch it belongs to: its own time, or an earlier-arrived time within a gap, plus a gap.
    """
    high, arrived = float("-inf"), []
    for seq, user, t, delta in sorted(edits):
        arrived.append((user, t, seq, delta, high - DELAY))
        high = max(high, t)
    users = defaultdict(list)
    for user, *row in arrived:
        users[user].append(row)
    sessions = []
    for user, rows in users.items():
        rows.sort()
        starts = [0, *(i for i in range(1, len(rows)) if rows[i][0] - rows[i - 1][0] > GAP), len(rows)]
        for a, b in zip(starts, starts[1:]):
            part = rows[a:b]
            certain = True
            for t, seq, _, watermark in part:
                if watermark >= t + GAP or watermark > part[0][0] + GAP and any(
                        s <= seq and abs(u - t) <= GAP and watermark >= u + GAP for u, s, *_ in part):
                    certain = False
                    break
            sessions.append((user, part[0][0], part[-1][0], len(part), sum(r[2] for r in part), certain))
    return sessions, high - DELAY
