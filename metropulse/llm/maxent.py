"""A maximum-entropy model of symbol sequences with hashed features.

Symbols stand in classes of ``WIDTH`` places. The chance of a symbol is that of its
class times that of its place within the class, each a softmax over ``WIDTH``
outcomes. Both use the same features of the two symbols before: none, the last
one, the one before it (a skip), and both together. A feature is hashed to a
row of one weight table, so the model has the same size whatever it reads.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

WIDTH = 32
SYMBOLS = WIDTH * WIDTH
ROWS = 1 << 16  # a row's number takes 16 bits
END = 0  # ends a text, and stands before its first symbol

POSITIONS_AT_ONCE = 8192
STEP = 0.3

# Odd multipliers that spread feature, symbols and class over the rows.
MIX = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D, 0x27D4EB2F], np.uint32)


def feature_rows(last: np.ndarray, skip: np.ndarray, scope: np.ndarray | int) -> np.ndarray:
    """The weight rows of each position's four features; ``scope`` is 0 for classes, else 1 + the class."""
    last, skip = last.astype(np.uint32) + np.uint32(1), skip.astype(np.uint32) + np.uint32(1)
    base = (np.zeros(len(last), np.uint32) + np.asarray(scope, np.uint32)) * MIX[3]
    mixed = np.stack([base, base + last * MIX[0], base + skip * MIX[1], base + last * MIX[0] + skip * MIX[2]], axis=1)
    mixed += np.arange(4, dtype=np.uint32) * np.uint32(0x165667B1)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    return (mixed >> np.uint32(16)).astype(np.uint16)


def starting_weights(counts: np.ndarray) -> np.ndarray:
    """Weights whose every prediction is the symbols' relative frequency."""
    weights = np.zeros((ROWS, WIDTH), np.float32)
    table = (counts + 0.1).reshape(WIDTH, WIDTH)
    none = np.zeros(1, np.intp)
    weights[feature_rows(none, none, 0)[0, 0]] += np.log(table.sum(1) / table.sum())
    for group in range(WIDTH):
        weights[feature_rows(none, none, group + 1)[0, 0]] += np.log(table[group] / table[group].sum())
    return weights


def worths(weights: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The exponentials of the summed weights of each position's features, and their sum per position."""
    scores = weights.take(rows[:, 0], axis=0)
    for feature in range(1, rows.shape[1]):
        scores += weights.take(rows[:, feature], axis=0)
    highest = scores
    while highest.shape[1] > 1:  # far faster than the maximum of many short rows
        half = highest.shape[1] // 2
        highest = np.maximum(highest[:, :half], highest[:, half:])
    scores -= highest
    np.exp(scores, out=scores)
    return scores, scores.sum(1, keepdims=True)


def decisions(symbols: np.ndarray) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
    """Positions in slices: their feature rows and outcome, first for the class, then for the place in it.

    ``symbols`` holds whole texts, each closed by ``END``.
    """
    for start in range(0, len(symbols), POSITIONS_AT_ONCE):
        part = slice(start, start + POSITIONS_AT_ONCE)
        group, place = np.divmod(symbols[part], WIDTH)
        before = symbols[max(start - 2, 0):start + len(group) - 1]
        before = np.concatenate([np.full(len(group) + 1 - len(before), END, np.uint16), before])
        last = before[1:]
        skip = np.where(last == END, np.uint16(END), before[:-1])  # a text knows nothing of the one before it
        yield part, feature_rows(last, skip, 0), group
        yield part, feature_rows(last, skip, group + 1), place


def log10_chances(weights: np.ndarray, symbols: np.ndarray) -> np.ndarray:
    """The base-10 logarithm of each symbol's chance after those before it."""
    result = np.zeros(len(symbols))
    for part, rows, outcome in decisions(symbols):
        worth, total = worths(weights, rows)
        result[part] += np.log10(np.maximum(worth[np.arange(len(rows)), outcome] / total[:, 0], 1e-30))
    return result


def learn(weights: np.ndarray, squares: np.ndarray, symbols: np.ndarray) -> None:
    """One pass of gradient steps over ``symbols``, in place; ``squares`` keeps each row's past gradients."""
    for _, rows, outcome in decisions(symbols):
        error, total = worths(weights, rows)
        error /= total
        error[np.arange(len(rows)), outcome] -= 1
        touched, place = places(rows.T.ravel())
        gradient = np.empty((WIDTH, len(touched)), np.float32)
        repeated = np.empty((rows.shape[1], len(rows)))  # each feature of a position gets the same error
        for column, values in enumerate(np.ascontiguousarray(error.T, np.float64)):
            repeated[:] = values
            gradient[column] = np.bincount(place, repeated.ravel(), len(touched))
        squares[touched] += np.square(gradient).mean(0)
        weights[touched] -= (gradient * (STEP / np.sqrt(squares[touched] + 1))).T


def places(rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The different rows, and the place of each given row among them."""
    seen = np.zeros(ROWS, bool)
    seen[rows] = True
    touched = np.flatnonzero(seen)
    place = np.empty(ROWS, np.intp)
    place[touched] = np.arange(len(touched))
    return touched, place[rows]
