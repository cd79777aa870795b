"""Suffix arrays by linear grouping.

Suffixes are first grouped by their longest Lyndon prefix, from the greatest
group down: the group's members point to the nearest earlier suffix of a
smaller group, and suffixes that are pointed to leave their group for a new one
behind it, those with more pointers further behind.  Then one pass over the
array in order places every suffix into the next free slot of its group.  No
part of the text is renamed or sorted again.
"""

from __future__ import annotations


def suffix_array(text: bytes) -> list[int]:
    """Starts of all suffixes of `text` in lexicographic order."""
    n = len(text)
    order = sorted(range(n), key=text.__getitem__)
    group, size, place = [0] * n, {}, [0] * n
    start = 0
    for k, suffix in enumerate(order):
        if k and text[suffix] != text[order[k - 1]]:
            start = k
        group[suffix] = start
        size[start] = size.get(start, 0) + 1
        place[suffix] = k
    before = [-1] * n
    end = n
    while end:
        start = group[order[end - 1]]
        pointed: dict[int, int] = {}
        for suffix in sorted(order[start:end]):
            earlier = suffix - 1
            while earlier >= 0 and group[earlier] >= start:
                earlier = before[earlier]
            before[suffix] = earlier
            if earlier >= 0:
                pointed[earlier] = pointed.get(earlier, 0) + 1
        by_count: dict[int, list[int]] = {}
        for suffix, count in pointed.items():
            by_count.setdefault(count, []).append(suffix)
        for count in sorted(by_count, reverse=True):
            moved: dict[int, int] = {}
            for suffix in by_count[count]:
                old = group[suffix]
                done = moved.get(old, 0)
                slot, here = old + size[old] - 1 - done, place[suffix]
                other = order[slot]
                order[slot], order[here] = suffix, other
                place[suffix], place[other] = slot, here
                moved[old] = done + 1
            for old, done in moved.items():
                new = old + size[old] - done
                size[old] -= done
                size[new] = done
                for slot in range(new, new + done):
                    group[order[slot]] = new
        end = start
    free, placed = dict.fromkeys(group, 0), [False] * n
    result = [0] * n

    def follow(suffix: int) -> None:
        while suffix >= 0 and not placed[suffix]:
            at = group[suffix]
            result[at + free[at]] = suffix
            free[at] += 1
            placed[suffix] = True
            suffix = before[suffix]

    follow(n - 1)
    for k in range(n):
        follow(result[k] - 1)
    return result
