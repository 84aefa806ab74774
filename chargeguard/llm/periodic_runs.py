"""Stretches of text that repeat the same words over and over.

A run is a stretch of consecutive words with a smallest period, long enough to
hold several periods, that can't be extended on either side.  Each run has a
Lyndon root: a period's worth of words that is smaller than all its proper
suffixes, under the usual order of words or under the reverse one.  Grouping
suffixes by their longest Lyndon prefix, as the first phase of Baier's suffix
sorting does, finds the roots in linear time; two neighbours in one group
repeat each other, and their common extension to both sides is the run.

Only words in a sequence that occurs again in the text can be in a run, so
the others are left out first.

Defined results: a null or empty text has no words and no runs; words are
separated by ASCII white space; rows that repeat are treated alike.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from chargeguard.functions.shipping import ship_with_tasks
from chargeguard.llm.batches import map_texts

ship_with_tasks(__name__)

#: Odd multiplier for hashes of word sequences.
FACTOR = np.uint64(0x9E3779B97F4A7C15)


def lyndon_groups(letters: list[int]) -> tuple[list[int], list[int]]:
    """Per position: the length of the longest Lyndon word that starts there, and a number shared by equal ones."""
    places: dict[int, list[int]] = {}
    for i, letter in enumerate(letters):
        places.setdefault(letter, []).append(i)
    # Groups are linked from the largest down; each has the prefix that its suffixes share.
    members = [places[letter] for letter in sorted(places)]
    sizes = [1] * len(members)
    lower = list(range(-1, len(members) - 1))
    upper = list(range(1, len(members) + 1))
    group = [0] * len(letters)
    for g, own in enumerate(members):
        for i in own:
            group[i] = g
    # Suffixes that aren't finished are linked too; the last entry is the end on both sides.
    left = [*range(-1, len(letters) - 1), -1]
    right = [*range(1, len(letters) + 1), -1]
    at = len(members) - 1
    while at >= 0:
        # The nearest unfinished suffix before a finished one takes over its prefix.
        times: dict[int, int] = {}
        for i in members[at]:
            if group[i] == at:
                before, after = left[i], right[i]
                right[before], left[after] = after, before
                if before >= 0:
                    times[before] = times.get(before, 0) + 1
        moved: dict[tuple[int, int], list[int]] = {}
        for i, n in times.items():
            moved.setdefault((group[i], n), []).append(i)
        for old, n in sorted(moved, reverse=True) if len(moved) > 1 else moved:
            new, above = len(members), upper[old]
            members.append(moved[old, n])
            sizes.append(sizes[old] + n * sizes[at])
            lower.append(old)
            upper.append(above)
            upper[old] = new
            if above < len(lower):
                lower[above] = new
            for i in moved[old, n]:
                group[i] = new
        at = lower[at]
    return [sizes[g] for g in group], group


def agreement(a: np.ndarray, b: np.ndarray) -> int:
    """How many leading elements two arrays share."""
    at, step, n = 0, 16, min(len(a), len(b))
    while at < n:
        to = min(n, at + step)
        differ = np.flatnonzero(a[at:to] != b[at:to])
        if len(differ):
            return at + int(differ[0])
        at, step = to, step * 2
    return n


def runs_of(words: np.ndarray, min_words: int, min_periods: int) -> set[tuple[int, int, int]]:
    """(start, length, period) of the runs in an array of word numbers."""
    found = set()
    at = np.arange(len(words))
    for letters in (words, -words):
        size, group = map(np.array, lyndon_groups(letters.tolist()))
        follows = np.where(at + size < len(words), group[np.minimum(at + size, len(words) - 1)] == group, False)
        is_first = np.where(at >= size, group[np.maximum(at - size, 0)] != group, True)
        for i in np.flatnonzero(follows & is_first).tolist():
            period = int(size[i])
            before = agreement(words[:i][::-1], words[: i + period][::-1])
            length = before + period + agreement(words[i:], words[i + period :])
            if length >= max(min_words, min_periods * period):
                found.add((i - before, length, period))
    return found


def recurring(words: np.ndarray, n: int) -> list[tuple[int, int]]:
    """Stretches, as (start, end), of words in sequences of ``n`` that occur more than once."""
    if len(words) <= n:
        return []
    keys = np.zeros(len(words) - n + 1, "uint64")
    for i in range(n):
        keys = (keys + words[i : i + len(keys)].astype("uint64") + np.uint64(1)) * FACTOR
    order = np.argsort(keys, kind="stable")
    equal = keys[order][1:] == keys[order][:-1]
    repeats = np.zeros(len(keys), bool)
    repeats[order[1:][equal]] = repeats[order[:-1][equal]] = True
    steps = np.zeros(len(words) + 1, "int64")
    steps[: len(keys)] += repeats
    steps[n:] -= repeats
    inside = np.concatenate([[0], np.cumsum(steps) > 0]).astype("int8")
    turns = np.flatnonzero(np.diff(inside))
    return list(zip(turns[::2].tolist(), turns[1::2].tolist()))


def find_runs(
    docs: DataFrame, keep: list[str], text_col: str = "text", min_words: int = 6, min_periods: int = 4
) -> DataFrame:
    """The columns ``keep`` with each text's ``runs`` and the text ``collapsed`` to one period of each.

    ``runs`` has (start, length, period) in words, by start and then period.
    A run has ``min_words`` and ``min_periods``, three at least.  A word goes
    from the collapsed text if any run holds it after the run's first period.
    """
    if min_periods < 3:
        raise ValueError("a run must hold three periods at least")
    # A run's words but for the last period occur again one period later.
    shortest = min(max(min_words, min_periods * q) - q for q in range(1, min_words + 1))

    def prepare():
        def find(texts: list[str]) -> dict[str, list]:
            runs, collapsed = [], []
            for text in texts:
                words = text.encode().split()  # bytes split at ASCII white space only
                numbers: dict[bytes, int] = {}
                codes = np.array([numbers.setdefault(w, len(numbers)) for w in words], "int64")
                own = [
                    (start + at, length, period)
                    for start, end in recurring(codes, shortest)
                    for at, length, period in runs_of(codes[start:end], min_words, min_periods)
                ]
                own.sort(key=lambda run: (run[0], run[2]))
                stays = np.ones(len(words), bool)
                for at, length, period in own:
                    stays[at + period : at + length] = False
                runs.append([{"start": a, "length": n, "period": p} for a, n, p in own])
                collapsed.append(b" ".join([w for w, stay in zip(words, stays.tolist()) if stay] if own else words).decode())
            return {"runs": runs, "collapsed": collapsed}

        return find

    return map_texts(
        docs, text_col, keep, prepare, "runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )
