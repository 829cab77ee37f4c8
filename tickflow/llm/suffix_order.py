"""Suffix arrays by grouping suffixes on their Lyndon prefixes, for many short texts at once.

First, suffixes are grouped by the longest Lyndon word they begin with, in
lexicographic order of those words. Groups are taken from the highest to the lowest.
Each member points to the nearest earlier suffix of a lower group; the suffixes
pointed at leave their group for new ones right behind it, by how often they were.
Then the groups are ordered from the lowest to the highest: a suffix ranks in its
group as the suffix behind its Lyndon word ranks among all, which is known by then.

The texts are independent, so each step handles one group of every text together.
"""

from __future__ import annotations

import numpy as np


def suffix_order(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Positions of all suffixes, text by text, each text's in lexicographic order.

    ``symbols`` holds the texts one after another from ``starts`` on. Each must end
    with a symbol smaller than all its others.
    """
    size = len(symbols)
    text = np.zeros(size, np.int64)
    text[starts[1:]] = 1
    text = np.cumsum(text)
    order = np.lexsort((symbols, text))
    group, end = grouped(symbols, starts, text, order)
    return ordered(group, end, order, size)


def grouped(symbols, starts, text, order):
    """Rearranges ``order`` by Lyndon groups. Returns each position's group, named by
    the group's first place in ``order``, and the places where groups end."""
    size = len(symbols)
    place = np.empty(size, np.int64)
    place[order] = np.arange(size)
    key = text[order] * (int(symbols.max()) + 1) + symbols[order]
    first = np.flatnonzero(np.r_[True, key[1:] != key[:-1]])
    group = np.full(size + 1, -1)  # the last entry stands before every text
    group[order] = np.repeat(first, np.diff(np.r_[first, size]))
    end = np.zeros(size + 1, np.int64)
    end[first] = np.r_[first[1:], size]
    before = np.arange(-1, size - 1)
    before[starts] = size
    before = np.r_[before, size]
    wanted = np.zeros(size, bool)

    bottom, top = starts.copy(), np.r_[starts[1:], size]
    while len(top):
        low = group[order[top - 1]]
        many = top - low
        shift = np.cumsum(many) - many
        members = order[np.repeat(low - shift, many) + np.arange(int(many.sum()))]
        own = np.repeat(low, many)
        left = members
        while len(left):  # nearest earlier suffix of a lower group
            at = before[left]
            high = group[at] >= own
            left, own = left[high], own[high]
            before[left] = before[at[high]]
        to = before[members]
        to = np.sort(to[to < size])
        if len(to):
            new = np.flatnonzero(np.r_[True, to[1:] != to[:-1]])
            count = np.diff(np.r_[new, len(to)])
            to = to[new]
            sort = np.lexsort((count, group[to]))
            to, count = to[sort], count[sort]
            of = group[to]
            new = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
            moved = np.diff(np.r_[new, len(to)])
            tail = end[of[new]] - moved  # where the ones that leave begin
            slots = np.repeat(tail - new, moved) + np.arange(len(to))
            # Members that stay but stand in the tail swap places with leavers from before it.
            wanted[to] = True
            there = order[slots]
            staying = there[~wanted[there]]
            free = place[to]
            free = free[free < np.repeat(tail, moved)]
            wanted[to] = False
            order[free], place[staying] = staying, free
            order[slots], place[to] = to, slots
            end[of[new]] = tail
            split = np.flatnonzero(np.r_[True, (of[1:] != of[:-1]) | (count[1:] != count[:-1])])
            group[to] = np.repeat(slots[split], np.diff(np.r_[split, len(to)]))
            end[slots[split]] = np.r_[slots[split[1:] - 1] + 1, slots[-1] + 1]
        more = low > bottom
        bottom, top = bottom[more], low[more]
    return group[:size], end[:size]


def ordered(group, end, order, size):
    """Orders the members of each group by the rank of the suffix behind their Lyndon word."""
    behind = np.arange(1, size + 1)
    behind[-1] = size - 1
    todo = np.arange(size - 1)
    while len(todo):  # nearest later suffix of the same or a lower group
        at = behind[todo]
        high = (group[at] > group[todo]) & (at != behind[at])
        todo = todo[high]
        behind[todo] = behind[at[high]]
    rank = group.copy()
    many = end[group] - group
    waits = many > 1
    todo = np.flatnonzero(waits)
    blocked = np.zeros(size, bool)
    filled = np.zeros(size, np.int64)
    while len(todo):
        # A group is ready once all suffixes of lower groups behind its members are ranked. Members
        # with one of their own group behind them come after the others, and take their order.
        after, of = behind[todo], group[todo]
        waiting = waits[after]
        held = of[waiting & (group[after] != of)]
        blocked[held] = True
        ready = ~waiting & ~blocked[of]
        blocked[held] = False
        now = todo[ready]
        now = now[np.lexsort((rank[behind[now]], group[now]))]
        of = group[now]
        new = np.flatnonzero(np.r_[True, of[1:] != of[:-1]])
        count = np.diff(np.r_[new, len(now)])
        rank[now] = np.repeat(of[new] + filled[of[new]] - new, count) + np.arange(len(now))
        filled[of[new]] += count
        waits[now] = False
        todo = todo[~ready]
    result = np.empty(size, np.int64)
    result[rank] = np.arange(size)
    return result
