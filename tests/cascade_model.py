"""A literal, tick-by-tick model of the cascade, used as a brute-force check.

It follows the definitions word for word: for every tick it rebuilds the
window sets, the exclusions and the counts from scratch. It is slow and only
meant for the small inputs the tests build.
"""

from __future__ import annotations

from collections import defaultdict


def model_verdicts(partials, window=60, count_windows=60, first=None, until=None):
    """partials: iterable of (tick, peer_id, isp_region, relay_ip, room, n_all, n_bad)."""
    rows = [tuple(p) for p in partials]
    if not rows:
        return set()
    by_tick = defaultdict(list)
    for r in rows:
        by_tick[r[0]].append(r)
    lo = min(by_tick) if first is None else first
    hi = max(by_tick) if until is None else until

    def win(u):
        out = []
        for s in range(u - window + 1, u + 1):
            out.extend(by_tick.get(s, ()))
        return out

    def stage(x_of, member_i, label_i, member_kind, group_kind, t):
        n_all = defaultdict(int)
        n_bad = defaultdict(int)
        labels = defaultdict(set)
        for u in range(t - count_windows + 1, t + 1):
            for r in x_of(u):
                m = r[member_i]
                n_all[m] += r[5]
                n_bad[m] += r[6]
                labels[m].add(r[label_i])
        now = x_of(t)
        out = []
        for m in n_all:
            if not (0 < n_bad[m] == n_all[m]):
                continue
            g = min(labels[m])
            d_all = len({r[member_i] for r in now if r[label_i] == g})
            d_bad = len({r[member_i] for r in now if r[label_i] == g and r[6] > 0})
            kind = group_kind if d_bad == d_all else member_kind
            out.append((t, kind, m, g))
        return out

    win_cache = {}

    def x1(u):
        if u not in win_cache:
            win_cache[u] = win(u)
        return win_cache[u]

    v1 = {}
    for t in range(lo - count_windows, hi + 1):
        v1[t] = stage(x1, 3, 4, "ip", "room", t)

    x2_cache = {}

    def x2(u):
        if u not in x2_cache:
            rooms = {v[3] for v in v1.get(u, ()) if v[1] == "room"}
            ips = {v[2] for v in v1.get(u, ()) if v[1] == "ip"}
            x2_cache[u] = [r for r in x1(u) if r[4] not in rooms and r[3] not in ips]
        return x2_cache[u]

    out = set()
    for t in range(lo, hi + 1):
        out.update(v1[t])
        out.update(stage(x2, 1, 2, "cid", "isp", t))
    return out
