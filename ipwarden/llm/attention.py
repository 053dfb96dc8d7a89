"""A small causal self-attention model over subword ids, in numpy."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator

import numpy as np

#: Tokens a window sees, and how many of them each window after the first scores.
WINDOW, STRIDE = 32, 26
WIDTH, HIDDEN = 24, 24
#: Frequent ids that are alone in their class.
OWN_CLASSES = 64


def power(x: np.ndarray) -> np.ndarray:
    """e^x within 6 %, in place: exact at whole powers of two and linear in between.

    It is positive and rises with x, so a softmax made of it is a distribution
    like any other, and numpy computes it several times faster.
    """
    x *= np.float32(2**23 / np.log(2))
    x += np.float32(127 * 2**23)
    np.clip(x, 0, 2.1e9, out=x)
    return x.astype(np.int32).view(np.float32)


def _softmax_loss(out: np.ndarray, wanted: np.ndarray, n: int) -> tuple[float, np.ndarray]:
    """Loss of the wanted columns as a share of ``n`` tokens, and its gradient by ``out``."""
    out -= out.max(axis=1, keepdims=True)
    odds = np.exp(out, out=out)
    odds /= odds.sum(axis=1, keepdims=True)
    at = np.arange(len(odds)), wanted
    loss = float(-np.log(odds[at] + 1e-30).sum()) / n
    odds[at] -= 1
    odds /= n
    return loss, odds


class Attention:
    """Predicts each token's id from the ids before it.

    One attention layer with a residual, one hidden layer and a softmax in two
    steps: over classes of ids, then over the ids of the class.  Both depend on
    the ids before.  The most frequent ids are alone in their class, and classes
    grow as ids get rarer, which keeps both steps short.  ``end`` is the id that
    ends a text and stands before its start.
    """

    def __init__(self, n_ids: int, seed: int = 0, counts: np.ndarray | None = None, end: int | None = None):
        rng = np.random.default_rng(seed)
        normal = lambda *shape: (rng.normal(size=shape) / np.sqrt(shape[0])).astype(np.float32)
        self.n_ids, self.end = n_ids, n_ids - 1 if end is None else end
        smooth = (np.zeros(n_ids) if counts is None else counts) + 0.5
        # class c holds the ids order[first[c]:first[c + 1]]
        order = np.argsort(-smooth, kind="stable")
        first = [*range(min(OWN_CLASSES, n_ids) + 1)]
        while first[-1] < n_ids:
            share = smooth[order[first[-1]]] / smooth.sum()
            first.append(min(n_ids, first[-1] + math.ceil(math.sqrt(2 / share))))
        self.first, self.place_of = np.array(first), np.argsort(order)
        self.class_of = np.repeat(np.arange(len(first) - 1), np.diff(first))[self.place_of].astype(np.int16)
        mass = np.add.reduceat(smooth[order], self.first[:-1])
        self.p = {
            "embed": (rng.normal(size=(n_ids, WIDTH)) * 0.5).astype(np.float32),
            "place": normal(WINDOW, WIDTH),
            # what a query asks of a key, as one matrix
            "match": normal(WIDTH, WIDTH) * np.float32(WIDTH ** -0.5),
            "value": normal(WIDTH, WIDTH), "hidden": normal(WIDTH, HIDDEN),
            "hidden_bias": np.zeros(HIDDEN, np.float32), "out": normal(HIDDEN, len(mass)),
            "out_bias": np.log(mass / mass.sum()).astype(np.float32),
            # by place in ``order``; the last column is the bias, at first the id's share of its class
            "within": np.column_stack([np.zeros((n_ids, HIDDEN)), np.log(
                smooth[order] / np.repeat(mass, np.diff(first)))]).astype(np.float32)}
        self.past = np.tril(np.ones((WINDOW, WINDOW), np.float32))

    def _by_class(self, wanted: np.ndarray) -> Iterator[tuple[np.ndarray, slice, np.ndarray]]:
        """Per class of several ids: where its ids are wanted, its rows of ``within``, and which of them."""
        classes = self.class_of[wanted]
        order = np.argsort(classes, kind="stable")
        ends = np.searchsorted(classes[order], np.arange(len(self.first)))
        for c in np.flatnonzero((np.diff(ends) > 0) & (np.diff(self.first) > 1)):
            at = order[ends[c]:ends[c + 1]]
            yield at, slice(self.first[c], self.first[c + 1]), self.place_of[wanted[at]] - self.first[c]

    def _forward(self, given: np.ndarray) -> tuple[np.ndarray, ...]:
        p = self.p
        x = p["embed"].take(given, axis=0)
        x += p["place"]
        scores = (x.reshape(-1, WIDTH) @ p["match"]).reshape(x.shape) @ x.transpose(0, 2, 1)
        scores = power(np.minimum(scores, 40, out=scores))
        scores *= self.past
        scores /= scores @ np.ones((WINDOW, 1), np.float32)
        mean = scores @ x
        seen = (mean.reshape(-1, WIDTH) @ p["value"]).reshape(x.shape)
        seen += x
        hidden = seen.reshape(-1, WIDTH) @ p["hidden"]
        hidden += p["hidden_bias"]
        return x, scores, mean, seen, np.maximum(hidden, 0, out=hidden)

    def _class_scores(self, hidden: np.ndarray, wanted: np.ndarray) -> np.ndarray:
        """Natural log probability of the class of each wanted id."""
        out = hidden @ self.p["out"] + self.p["out_bias"]
        np.clip(out, -40, 40, out=out)
        odds = power(out)
        picked = odds[np.arange(len(odds)), self.class_of[wanted]]
        return np.log(picked / (odds @ np.ones(odds.shape[1], np.float32)))

    def _add_within(self, scores: np.ndarray, hidden: np.ndarray, wanted: np.ndarray) -> None:
        """Add the log probability of each wanted id within its class."""
        for at, rows, which in self._by_class(wanted):
            within = self.p["within"][rows]
            for lo in range(0, len(at), step := max(1, (1 << 20) // len(within))):
                some = at[lo:lo + step]
                out = hidden[some] @ within[:, :-1].T
                out += within[:, -1]
                np.clip(out, -40, 40, out=out)
                odds = power(out)
                scores[some] += np.log(odds[np.arange(len(some)), which[lo:lo + step]]
                                       / (odds @ np.ones(len(within), np.float32)))

    def _gradients(self, given: np.ndarray, wanted: np.ndarray) -> tuple[float, dict[str, np.ndarray | tuple]]:
        """Mean loss and its gradients; those of ``embed`` and ``within`` as rows and their values."""
        p = self.p
        x, attention, mean, seen, hidden = self._forward(given)
        flat = lambda a: a.reshape(-1, a.shape[-1])
        out = hidden @ p["out"] + p["out_bias"]
        wanted, n = wanted.ravel(), wanted.size
        loss, odds = _softmax_loss(out, self.class_of[wanted], n)
        g = {"out": hidden.T @ odds, "out_bias": odds.sum(axis=0)}
        d_hidden = odds @ p["out"].T
        touched, changes = [np.empty(0, np.int64)], [np.empty((0, HIDDEN + 1), np.float32)]
        for at, rows, which in self._by_class(wanted):
            within, seen_by = p["within"][rows], hidden[at]
            more, odds = _softmax_loss(seen_by @ within[:, :-1].T + within[:, -1], which, n)
            loss += more
            d_hidden[at] += odds @ within[:, :-1]
            touched.append(np.arange(rows.start, rows.stop))
            changes.append(np.column_stack([odds.T @ seen_by, odds.sum(axis=0)]))
        g["within"] = np.concatenate(touched), np.concatenate(changes)
        d_hidden *= hidden > 0
        g["hidden"], g["hidden_bias"] = flat(seen).T @ d_hidden, d_hidden.sum(axis=0)
        d_seen = (d_hidden @ p["hidden"].T).reshape(x.shape)
        d_mean = d_seen @ p["value"].T
        g["value"] = flat(mean).T @ flat(d_seen)
        d_attention = d_mean @ x.transpose(0, 2, 1)
        d_scores = attention * (d_attention - (d_attention * attention).sum(axis=2, keepdims=True))
        to_x = d_scores @ x
        g["match"] = flat(x).T @ flat(to_x)
        d_x = d_seen + attention.transpose(0, 2, 1) @ d_mean + to_x @ p["match"].T
        d_x += d_scores.transpose(0, 2, 1) @ (x @ p["match"])
        g["place"] = d_x.sum(axis=0)
        order = np.argsort(given, axis=None, kind="stable")
        ids, starts = np.unique(given.ravel()[order], return_index=True)
        g["embed"] = ids, np.add.reduceat(flat(d_x)[order], starts)
        return loss, g

    def learn(self, batches: Iterable[np.ndarray], rate: Callable[[int], float]) -> tuple[list[float], dict[str, np.ndarray]]:
        """One step of Adam for each batch of windows (rows of ``WINDOW + 1`` ids).

        Returns the losses, and for each parameter how many steps changed each of its rows.
        """
        first = {n: np.zeros_like(v) for n, v in self.p.items()}
        second = {n: np.zeros_like(v) for n, v in self.p.items()}
        changed = {n: np.zeros(len(v), np.float32) for n, v in self.p.items()}
        losses = []
        for step, rows in enumerate(batches, 1):
            loss, gradients = self._gradients(rows[:, :-1], rows[:, 1:])
            losses.append(loss)
            now = rate(step)
            for name, g in gradients.items():
                at, g = g if isinstance(g, tuple) else (slice(None), g)
                one, two = first[name][at], second[name][at]
                one += 0.1 * (g - one)
                two += 0.01 * (g * g - two)
                first[name][at], second[name][at] = one, two
                changed[name][at] += 1
                change = one / (1 - 0.9 ** step) / (np.sqrt(two / (1 - 0.99 ** step)) + 1e-8)
                self.p[name][at] -= (now * change).astype(np.float32)
        return losses, changed

    def fit(self, windows: np.ndarray, steps: int = 600, batch: int = 128, rate: float = 0.01,
            seed: int = 0) -> float:
        """Train on random batches of the windows; returns the last mean loss."""
        rng = np.random.default_rng(seed)
        batches = (windows[rng.integers(0, len(windows), batch)] for _ in range(steps if len(windows) else 0))
        losses, _ = self.learn(batches, lambda step: rate * (1 - step / (steps + 1)))
        return float(np.mean(losses[-50:])) if losses else float("nan")

    def score(self, ids: np.ndarray, ends: np.ndarray, windows: int = 128) -> np.ndarray:
        """Natural log probability of every token, given the tokens before it.

        ``ids`` holds texts one after another; text i lies in ends[i]:ends[i + 1].
        Windows overlap, and a token is scored once, by the first window that
        holds it; later windows give it at least WINDOW - STRIDE tokens before.
        """
        given = np.append(self.end, ids[:-1])
        given[ends[:-1][ends[:-1] < len(given)]] = self.end
        lengths = np.diff(ends)
        n = np.where(lengths > 0, 1 + -(-np.maximum(lengths - WINDOW, 0) // STRIDE), 0)
        text = np.repeat(np.arange(len(n)), n)
        number = np.arange(len(text)) - np.repeat(np.cumsum(n) - n, n)
        starts, stops = ends[text] + number * STRIDE, ends[text + 1]
        out = np.empty(len(ids), np.float32)
        # few windows at a time stay in the cache; classes want many tokens at a time
        for begin in range(0, len(starts), 32 * windows):
            places, hiddens, scores = [], [], []
            for lo in range(begin, min(begin + 32 * windows, len(starts)), windows):
                part = slice(lo, min(lo + windows, begin + 32 * windows))
                at = starts[part, None] + np.arange(WINDOW)
                scored = (at < stops[part, None]) & (
                    (number[part, None] == 0) | (np.arange(WINDOW) >= WINDOW - STRIDE))
                at = np.minimum(at, len(ids) - 1)
                places.append(at[scored])
                hiddens.append(self._forward(given[at])[-1][scored.ravel()])
                scores.append(self._class_scores(hiddens[-1], ids[places[-1]]))
            at, found = np.concatenate(places), np.concatenate(scores)
            self._add_within(found, np.concatenate(hiddens), ids[at])
            out[at] = found
        return out
