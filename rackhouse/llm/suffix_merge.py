"""Sorted runs of suffixes: front coding, and merging that never compares a known common prefix again."""

from __future__ import annotations

from collections.abc import Iterator


def common_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix of two strings whose first ``known`` bytes are equal."""
    shorter = min(len(a), len(b))
    while known < shorter:
        step = min(64, shorter - known)
        if differ := int.from_bytes(a[known:known + step]) ^ int.from_bytes(b[known:known + step]):
            return known + step - (differ.bit_length() + 7) // 8
        known += step
    return shorter


def front_coded(run: list[bytes]) -> tuple[list[int], list[bytes]]:
    """For each string of a sorted run what it shares with the one before, and the rest of it."""
    shared, rests, before = [], [], b""
    for text in run:
        n = common_prefix(before, text)
        shared.append(n)
        rests.append(text[n:])
        before = text
    return shared, rests


def merged(runs: list[tuple[list[int], list[bytes]]]) -> Iterator[tuple[int, int, int]]:
    """Merge front-coded runs with a loser tree: (prefix shared with the string before, run, place in the run).

    Each loser keeps how much it shares with the last winner. Of two strings the one that shares more with it comes
    first; only when both share the same is anything compared, and then only from there on.
    """
    n = len(runs)
    heads, places, shares = [b""] * n, [-1] * n, [0] * n

    def advance(run: int) -> None:
        shared, rests = runs[run]
        places[run] += 1
        if (at := places[run]) < len(shared):
            heads[run], shares[run] = heads[run][:shared[at]] + rests[at], shared[at]
        else:
            shares[run] = -1  # an ended run loses to all others

    def play(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser's share is from now on the one with the winner."""
        if shares[a] != shares[b]:
            return (a, b) if shares[a] > shares[b] else (b, a)
        if shares[a] < 0:
            return a, b
        x, y = heads[a], heads[b]
        both = common_prefix(x, y, shares[a])
        first, last = (a, b) if x[both:both + 1] <= y[both:both + 1] else (b, a)
        shares[last] = both
        return first, last

    for run in range(n):
        advance(run)
    losers, winners = [0] * n, [0] * n + list(range(n))
    for node in range(n - 1, 0, -1):
        winners[node], losers[node] = play(winners[2 * node], winners[2 * node + 1])
    winner = winners[1] if n > 1 else 0
    while n and shares[winner] >= 0:
        yield shares[winner], winner, places[winner]
        advance(winner)
        node = (winner + n) // 2
        while node:
            winner, losers[node] = play(winner, losers[node])
            node //= 2
