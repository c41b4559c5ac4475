"""A small causal self-attention model over subword ids, trained and run in NumPy.

One attention layer looks back over the nearest pieces.  Its output weighs a
few dozen distributions over the vocabulary, whose mixture is the prediction.
A mixture needs only the next piece's entry of each distribution, not a sum
over the vocabulary, which keeps scoring cheap.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass, replace

import numpy as np

# Each window scores FRESH pieces and repeats the BEFORE pieces ahead of them as context.
FRESH, BEFORE = 32, 16
WIDTH, PARTS = 16, 128
MASKED = -1e4
# Places predicted at once, so that their weights stay in the processor's cache.
SLICE = 1024
# Rows of a tall matrix multiplied at once: small products need no repacking and take half the time.
TALL = 256
# Rows added up by one small matrix product.
BLOCK = 16
# The network's weights: those with a row per piece, and those that all pieces share.
BY_PIECE, COMMON = ("query", "key", "value", "own"), ("near", "out", "bias")


def _exp(weight: np.ndarray) -> np.ndarray:
    """Exponentials in place, of 60 at most."""
    # Looking for the largest weight is much cheaper than capping all of them, which is hardly ever needed.
    if not weight.max(initial=0) <= 60:
        np.minimum(weight, 60, out=weight)
    return np.exp(weight, out=weight)


class Scratch(dict):
    """Arrays by name that are used again and again; fresh memory would cost more time than the arithmetic on it."""

    def __call__(self, name: str, *shape: int) -> np.ndarray:
        size = math.prod(shape)
        if name not in self or len(self[name]) < size:
            self[name] = np.empty(size, np.float32)
        return self[name][:size].reshape(shape)

    def rows(self, name: str, table: np.ndarray, at: np.ndarray) -> np.ndarray:
        """The rows of ``table`` at ``at``, all of which exist."""
        # take() copies rows several times faster than indexing does, and straight into ``out`` unless it checks them.
        return table.take(at, 0, out=self(name, *at.shape, table.shape[1]), mode="clip")


def spans(length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Windows over sequences that lie one after another, and the sequence of each.

    A window is given by its first fresh place and by the start and end of its sequence.
    """
    count = -(-length // FRESH)
    owner = np.repeat(np.arange(len(length)), count)
    end = np.cumsum(length)
    at = (np.arange(len(owner)) - np.repeat(np.cumsum(count) - count, count)) * FRESH
    return np.column_stack([at + (end - length)[owner], (end - length)[owner], end[owner]]), owner


def places(span: np.ndarray) -> np.ndarray:
    """Positions (window, BEFORE + FRESH) of the given windows, -1 outside the window's own sequence."""
    at = span[:, :1] + np.arange(-BEFORE, FRESH)
    at[(at < span[:, 1:2]) | (at >= span[:, 2:])] = -1
    return at


def windows(length: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of all windows, and the sequence of each; every position is among the last FRESH of exactly one window."""
    span, owner = spans(length)
    return places(span), owner


@dataclass
class Attention:
    """Tables have a row per piece and a last one for places outside the text.

    Keys carry one more column, a weight of their own, which masks those places;
    queries have a constant 1 against it.
    """

    query: np.ndarray
    key: np.ndarray
    value: np.ndarray
    own: np.ndarray
    near: np.ndarray
    out: np.ndarray
    bias: np.ndarray
    mixture: np.ndarray

    @classmethod
    def start(cls, usual: np.ndarray, rng: np.random.Generator) -> Attention:
        """Small random weights; ``usual`` is the share of each piece in the corpus."""
        n = len(usual) + 1
        draw = lambda *shape: rng.normal(0, 0.3, shape).astype(np.float32)
        key = draw(n, WIDTH + 1)
        key[:, -1] = 0
        key[-1] = 0
        key[-1, -1] = MASKED
        mixture = usual[:, None] * np.exp(rng.normal(0, 1, (n - 1, PARTS)))
        query = draw(n, WIDTH + 1)
        query[:, -1] = 1
        return cls(query, key, draw(n, WIDTH), draw(n, WIDTH), np.zeros(BEFORE + FRESH, np.float32),
                   draw(WIDTH, PARTS), np.zeros(PARTS, np.float32), (mixture / mixture.sum(axis=0)).astype(np.float32))

    def spread(self, small: np.ndarray, others: np.ndarray, usual: np.ndarray) -> Attention:
        """Tables for the whole vocabulary; ``others`` share one row, split by their usual shares in the mixture."""
        row = np.append(small, len(self.own) - 1)
        mixture = self.mixture[small]
        mixture[others] *= (usual[others] / max(usual[others].sum(), 1e-300))[:, None].astype(np.float32)
        return Attention(self.query[row], self.key[row], self.value[row], self.own[row], self.near, self.out, self.bias, mixture)

    def distance(self) -> np.ndarray:
        """Weight of each key for each query by how far back it lies; later keys are masked."""
        back = np.arange(BEFORE, BEFORE + FRESH)[:, None] - np.arange(BEFORE + FRESH)
        return np.where(back >= 0, self.near[np.maximum(back, 0)], np.float32(MASKED))

    def look(self, pieces: np.ndarray, room: Scratch) -> tuple:
        """Attention of the fresh places of each window, its sums, what they see elsewhere, and that with what they see in themselves."""
        fresh = pieces[:, BEFORE:]
        query, key, value = room.rows("query", self.query, fresh), room.rows("key", self.key, pieces), room.rows("value", self.value, pieces)
        weight = np.matmul(query, key.transpose(0, 2, 1), out=room("weight", *fresh.shape, pieces.shape[1]))
        weight += self.distance()
        total = (_exp(weight).reshape(-1, pieces.shape[1]) @ np.ones(pieces.shape[1], np.float32)).reshape(*fresh.shape, 1) + np.float32(1e-30)
        context = np.matmul(weight, value, out=room("context", *fresh.shape, WIDTH))
        context /= total
        own = room.rows("own", self.own, fresh)
        return query, key, value, weight, total, context, np.add(context, own, out=own)

    def predict(self, seen: np.ndarray, following: np.ndarray, favour: np.ndarray, room: Scratch) -> tuple[np.ndarray, ...]:
        """Weight of each distribution, the same times its entry for the next piece, and both sums.

        The second sum over the first is the mixture's probability.  The sums
        count each distribution by its ``favour``, the weights themselves don't.
        """
        part = room("part", len(seen), PARTS)
        for i in range(0, len(seen), TALL):
            np.matmul(seen[i:i + TALL], self.out, out=part[i:i + TALL])
        _exp(part)
        earned = room.rows("earned", self.mixture, following)
        earned *= part
        return part, earned, part @ favour, earned @ favour

    def favour(self) -> np.ndarray:
        """How much each distribution counts whatever is seen, 1 at most."""
        return np.exp(self.bias - self.bias.max())

    def log10(self, pieces: np.ndarray, following: np.ndarray, length: np.ndarray, rows: int = SLICE // FRESH) -> np.ndarray:
        """Log10 probability of each sequence: ``following[i]`` comes after ``pieces[i]``."""
        span, _ = spans(length)
        pieces, favour = np.append(pieces, len(self.own) - 1), self.favour()
        chance, room = np.empty(len(following)), Scratch()
        for i in range(0, len(span), rows):
            at = places(span[i:i + rows])
            fresh = at[:, BEFORE:]
            real = fresh >= 0
            fresh = fresh[real]
            total, earned = self.predict(self.look(pieces[at], room)[-1][real], following[fresh], favour, room)[2:]
            chance[fresh] = earned / total
        return np.bincount(np.repeat(np.arange(len(length)), length), np.log10(chance), len(length))


def _row_sums(rows: np.ndarray, values: np.ndarray, room: Scratch) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows, and the sums of the values that belong to them."""
    order = np.argsort(rows, kind="stable")
    return _sorted_sums(rows[order], room.rows("sorted", values, order), room)


def _sorted_sums(rows: np.ndarray, values: np.ndarray, room: Scratch, scale: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """The same for rows in order, each of the values times its ``scale``.

    Matrix products add up each block; only the few rows that go on from one
    block to the next have more than one sum then, and these are added up in turn.
    """
    new = np.append(True, rows[1:] != rows[:-1])
    if len(rows) < BLOCK:
        start = np.flatnonzero(new)
        return rows[start], np.add.reduceat(values if scale is None else values * scale[:, None], start, axis=0)
    count = -(-len(rows) // BLOCK)
    # The last block is filled up with places that count nothing.
    first = np.zeros(count * BLOCK, bool)
    first[:len(rows)] = new
    first[::BLOCK] = True
    group = np.cumsum(first, dtype=np.int32).reshape(count, BLOCK)
    group -= group[:, :1].copy()
    member = np.eye(BLOCK, dtype=np.float32).take(group, 0)
    if scale is not None:
        member.reshape(-1, BLOCK)[:len(rows)] *= scale[:, None]
    sums, whole = room("sums", count * BLOCK, values.shape[1]), len(rows) // BLOCK
    np.matmul(member[:whole].transpose(0, 2, 1), values[:whole * BLOCK].reshape(whole, BLOCK, -1), out=sums[:whole * BLOCK].reshape(whole, BLOCK, -1))
    if whole < count:
        rest = values[whole * BLOCK:]
        np.matmul(member[whole, :len(rest)].T, rest, out=sums[whole * BLOCK:])
    group += np.arange(0, count * BLOCK, BLOCK, dtype=np.int32)[:, None]
    at, new, rows = group.ravel()[first], new[first[:len(rows)]], rows[first[:len(rows)]]
    total, more = sums.take(at[new], 0), np.flatnonzero(~new)
    if len(more):
        again, further = _sorted_sums(rows[more], sums.take(at[more], 0), room)
        total[np.searchsorted(rows[new], again)] += further
    return rows[new], total


def remixed(credit: np.ndarray, usual: np.ndarray) -> np.ndarray:
    """The distributions that earned ``credit`` per piece, leaning towards the ``usual`` shares."""
    lean = 0.02 * credit.sum(axis=0) + 1
    return ((credit + lean * usual[:, None]) / (credit.sum(axis=0) + lean)).astype(np.float32)


class Learner:
    """Gradient steps on a model's network, in place, each weight's scaled by its usual size.

    A step touches only the rows of pieces that it has read, so its cost does
    not depend on the size of the vocabulary.  ``credit`` sums the shares that the distributions had in predicting each piece.
    """

    def __init__(self, model: Attention, rate: float):
        self.model, self.rate, self.steps = model, rate, 0
        self.spread = {n: np.zeros_like(getattr(model, n)) for n in BY_PIECE + COMMON}
        self.credit = np.zeros((len(model.mixture), PARTS), np.float32)
        self.room = Scratch()

    def step(self, window: np.ndarray, real: np.ndarray, target: np.ndarray) -> None:
        """Learn the ``target`` pieces that follow the ``real`` ones among the fresh places of each window."""
        model, room = self.model, self.room
        query, key, value, weight, total, context, seen = model.look(window, room)
        # In order of their targets, places that earn credit for the same piece lie together.
        order = np.argsort(target, kind="stable")
        target, place = target[order], np.flatnonzero(real)[order]
        at_seen = room("at_seen", *seen.shape)
        at_seen[:] = 0
        out, bias = np.zeros_like(model.out), np.zeros_like(model.bias)
        # The favour of each distribution is a factor of whole columns, so it can wait until these are added up.
        favour = model.favour()
        back_out = np.ascontiguousarray((model.out * favour).T)
        for i in range(0, len(target), SLICE):
            at, following = place[i:i + SLICE], target[i:i + SLICE]
            saw = room.rows("saw", seen.reshape(-1, WIDTH), at)
            part, share, sums, earned = model.predict(saw, following, favour, room)
            rows, credit = _sorted_sums(following, share, room, 1 / earned)
            credit *= favour
            self.credit[rows] += credit
            # Slopes are divided by the sums where rows are short.
            share *= (sums / earned)[:, None]
            part -= share
            each = 1 / sums
            slope = part @ back_out
            slope *= each[:, None]
            at_seen.reshape(-1, WIDTH)[at] = slope
            saw *= each[:, None]
            for j in range(0, len(part), TALL):
                out += saw[j:j + TALL].T @ part[j:j + TALL]
            bias += each @ part
        out *= favour
        bias *= favour
        for slope in (at_seen, out, bias):
            slope /= len(target)
        # Slopes of two tables side by side, as both have a row for the same pieces.
        fresh, every = room("fresh", *seen.shape[:2], 2 * WIDTH), room("every", *window.shape, 2 * WIDTH + 1)
        fresh[:, :, WIDTH:] = at_seen
        # The attention's weights add up to ``total``, not to 1.
        at_seen /= total
        at_weight = np.matmul(at_seen, value.transpose(0, 2, 1), out=room("at_weight", *weight.shape))
        at_weight -= np.einsum("ijk,ijk->ij", at_seen, context)[:, :, None]
        at_weight *= weight
        back = np.arange(BEFORE, BEFORE + FRESH)[:, None] - np.arange(BEFORE + FRESH)
        near = np.bincount(np.maximum(back, 0).ravel(), np.where(back >= 0, at_weight.sum(axis=0), 0).ravel(), BEFORE + FRESH)
        np.matmul(at_weight, key[:, :, :WIDTH], out=fresh[:, :, :WIDTH])
        np.matmul(at_weight.transpose(0, 2, 1), query, out=every[:, :, :WIDTH + 1])
        np.matmul(weight.transpose(0, 2, 1), at_seen, out=every[:, :, WIDTH + 1:])
        read, fresh = _row_sums(window[:, BEFORE:].ravel(), fresh.reshape(-1, 2 * WIDTH), room)
        looked, every = _row_sums(window.ravel(), every.reshape(-1, 2 * WIDTH + 1), room)
        # The last column of the queries stays 1.
        query, own, key, value = np.pad(fresh[:, :WIDTH], ((0, 0), (0, 1))), fresh[:, WIDTH:], every[:, :WIDTH + 1], every[:, WIDTH + 1:]
        key[looked == len(model.own) - 1] = 0
        self.steps += 1
        for name, at, slope in (("query", read, query), ("own", read, own), ("key", looked, key), ("value", looked, value),
                                ("near", ..., near), ("out", ..., out), ("bias", ..., bias)):
            spread = self.spread[name][at] * 0.99
            spread += 0.01 * slope ** 2
            self.spread[name][at] = spread
            usual = np.sqrt(spread, out=spread)
            usual *= (1 - 0.99 ** self.steps) ** -0.5
            usual += 1e-8
            getattr(model, name)[at] -= self.rate * slope / usual


def train(pieces: np.ndarray, following: np.ndarray, length: np.ndarray, usual: np.ndarray,
          passes: int = 6, rows: int = 128, rate: float = 0.03, seed: int = 11) -> Attention:
    """Fit a model to sequences of pieces below ``len(usual)``.

    The network takes gradient steps; the distributions are re-estimated from the
    shares they had in predicting each piece, leaning towards ``usual``.
    """
    rng = np.random.default_rng(seed)
    # Only pieces of the sample need tables while training; the others stand together as one.
    seen_pieces = np.unique(np.concatenate([pieces, following]))
    others = np.setdiff1d(np.arange(len(usual)), seen_pieces)
    small = np.full(len(usual), len(seen_pieces))
    small[seen_pieces] = np.arange(len(seen_pieces))
    everything, usual = usual, np.append(usual[seen_pieces], usual[others].sum())
    pieces, following = small[pieces], small[following]
    learner = Learner(Attention.start(usual, rng), rate)
    place, _ = windows(length)
    pieces = np.append(pieces, len(usual))
    for turn in range(passes):
        for i, batch in enumerate(np.array_split(rng.permutation(len(place)), max(1, len(place) // rows))):
            if not len(batch):
                continue
            fresh = place[batch][:, BEFORE:]
            learner.step(pieces[place[batch]], fresh >= 0, following[fresh[fresh >= 0]])
            if learner.steps % 20 == 0 or (turn == passes - 1 and i == max(1, len(place) // rows) - 1):
                learner.model.mixture = remixed(learner.credit, usual)
                learner.credit *= 0.9
    return learner.model.spread(small, others, everything)


def study(model: Attention, texts: Iterable[tuple[np.ndarray, np.ndarray, np.ndarray]],
          rows: int = 256, rate: float = 0.003, seed: int = 13) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Go on training a copy of ``model`` on ``texts``, groups of (pieces, following, length).

    Returns what ``joined`` needs, as sums that can be added up over many
    calls: the pieces read or predicted; for each of them how often it was read,
    the change of its weights times that number, and its credits; then the same
    for the weights that all share.
    """
    rng = np.random.default_rng(seed)
    learner = Learner(replace(model, **{n: getattr(model, n).copy() for n in BY_PIECE + COMMON}), rate)
    read, short = np.zeros(len(model.own)), np.min_scalar_type(len(model.own))
    for pieces, following, length in texts:
        span, _ = spans(length)
        read += np.bincount(pieces, minlength=len(read))
        # Short integers are sorted several times faster.
        pieces, following = np.append(pieces, len(read) - 1).astype(short), following.astype(short)
        for batch in np.array_split(rng.permutation(len(span)), -(-len(span) // rows)):
            place = places(span[batch])
            fresh = place[:, BEFORE:]
            learner.step(pieces[place], fresh >= 0, following[fresh[fresh >= 0]])
    met = np.flatnonzero((read[:-1] > 0) | learner.credit.any(axis=1))
    often = read[met, None].astype(np.float32)
    by_piece = np.concatenate([often, *[(getattr(learner.model, n)[met] - getattr(model, n)[met]) * often for n in BY_PIECE],
                               learner.credit[met]], axis=1)
    common = np.concatenate([[1.0], *[(getattr(learner.model, n) - getattr(model, n)).ravel() for n in COMMON]]) * read.sum()
    return met, by_piece, common.astype(np.float32)


def joined(model: Attention, by_piece: np.ndarray, common: np.ndarray, usual: np.ndarray) -> Attention:
    """``model`` with the mean change of its weights and the distributions that all credits give."""
    change = by_piece[:, 1:-PARTS] / np.maximum(by_piece[:, :1], 1)
    ends = np.cumsum([getattr(model, n).shape[1] for n in BY_PIECE])
    new = {n: getattr(model, n) + c for n, c in zip(BY_PIECE, np.split(change, ends[:-1], axis=1), strict=True)}
    ends = np.cumsum([getattr(model, n).size for n in COMMON])
    new |= {n: getattr(model, n) + c.reshape(getattr(model, n).shape)
            for n, c in zip(COMMON, np.split(common[1:] / max(common[0], 1), ends[:-1]), strict=True)}
    return Attention(**{n: x.astype(np.float32) for n, x in new.items()}, mixture=remixed(by_piece[:-1, -PARTS:], usual))
