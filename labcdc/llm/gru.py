"""A small gated recurrent language model in numpy.

The next word is predicted as its class and then by yes-or-no questions that
halve the class until one word is left.  Classes hold about equal shares of the
text, and so do the halves: a frequent word takes few questions or none, and the
work for a word grows with the logarithm of the vocabulary.  Documents
run in lanes beside each other; a lane's state is carried from window to window
and cleared where a document begins.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np

HIDDEN = 32
LANES, STEPS = 256, 16
SCORED_STEPS = 64
PREDICTED = 8192  # states that are turned into predictions at once
# Training runs the pieces of a long text beside each other.  Each starts from the state after the words before it.
PIECE, CONTEXT = 4096, 64
RATE, CLIP = 0.2, 1.0
REPEATS = 64  # keys with more rows are summed each on its own
CLASSES = 64
Weights = dict[str, np.ndarray]
# Each entry's number when entries are sorted by class, where the classes begin and end, each number's questions
# (one row for each turn) and how many they are.  A question is named by the first number on its upper side.
Classes = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def cut_classes(counts: np.ndarray) -> Classes:
    """Classes of about equal mass, and the questions within them."""
    order = np.argsort(-counts, kind="stable")
    upto = np.concatenate([[0], np.cumsum(counts[order] + 0.5)])
    number = np.empty(len(counts), np.int32)
    number[order] = np.arange(len(counts))
    edges, most = [0], min(CLASSES, math.isqrt(len(counts)) + 1)
    while edges[-1] < len(counts):  # a word that fills a class leaves the others even shares of the rest
        share = (upto[-1] - upto[edges[-1]]) / max(most - len(edges) + 1, 1)
        edges.append(min(max(int(np.searchsorted(upto, upto[edges[-1]] + share * 1.0001, "right")) - 1, edges[-1] + 1), len(counts)))
    edges = np.array(edges)
    numbers = np.arange(len(counts))
    group = np.searchsorted(edges, numbers, "right") - 1
    low, high, turns = edges[group], edges[group + 1], []
    while (open_ := high - low > 1).any():
        middle = np.clip(np.searchsorted(upto, (upto[low] + upto[high]) / 2), low + 1, high - 1)
        turns.append(np.where(open_, middle, 0).astype(np.int32))
        upper = numbers >= middle
        low, high = np.where(open_ & upper, middle, low), np.where(open_ & ~upper, middle, high)
    questions = np.array(turns, np.int32).reshape(-1, len(counts))
    return number, edges, questions, (questions > 0).sum(axis=0).astype(np.uint8)


def new_weights(counts: np.ndarray, seed: int = 1) -> Weights:
    """Weights that start from the words' frequencies."""
    number, edges, questions, _ = cut_classes(counts)
    rng = np.random.default_rng(seed)
    shapes = {"words": (len(counts), 3 * HIDDEN), "state": (HIDDEN, 3 * HIDDEN), "class": (HIDDEN, len(edges) - 1),
              "class_bias": (len(edges) - 1,), "question": (len(counts), HIDDEN), "question_bias": (len(counts),)}
    weights = {k: (np.zeros(s) if "bias" in k or k == "question" else rng.normal(0, 0.1, s)).astype(np.float32) for k, s in shapes.items()}
    share = np.empty(len(counts))
    share[number] = counts + 0.5
    whole = np.add.reduceat(share, edges[:-1])
    weights["class_bias"][:] = np.log(whole / whole.max())
    sides = np.zeros((2, len(counts)))
    for asked in questions:
        upper = np.arange(len(counts)) >= asked
        sides += [np.bincount(asked, share * side, len(counts)) for side in (~upper, upper)]
    put = np.unique(questions[questions > 0])
    weights["question_bias"][put] = np.log(sides[1, put] / sides[0, put])
    return weights


def flat(weights: Weights) -> np.ndarray:
    return np.concatenate([w.ravel() for w in weights.values()])


def unflat(values: np.ndarray, like: Weights) -> Weights:
    out, at = {}, 0
    for k, w in like.items():
        out[k] = values[at:at + w.size].reshape(w.shape).astype(np.float32)
        at += w.size
    return out


def lanes(texts: list[np.ndarray], end: int, count: int = LANES, steps: int = STEPS,
          parts: list[tuple[int, bool]] | None = None) -> Iterator[tuple[np.ndarray, ...]]:
    """Windows of (input, target, document, first word or not) over texts dealt to lanes; document -1 is not predicted.

    A text's words follow the end token of the text before, and its own end token is its last target.
    ``parts`` has, for each text, how many of its first words are only context and whether its end is that of a document.
    Lanes are in falling order of length, and a window holds only the first ones, those that still have words.
    """
    load, dealt = np.zeros(count, np.int64), [[] for _ in range(count)]
    for doc in sorted(range(len(texts)), key=lambda i: -len(texts[i])):
        k = int(load.argmin())
        dealt[k].append(doc)
        load[k] += len(texts[doc]) + 1
    order = np.argsort(-load, kind="stable")
    load, dealt = load[order], [dealt[k] for k in order]
    height = -(-int(load[0]) // steps) * steps
    target = np.full((count, height), end, np.int32)
    owner = np.full((count, height), -1, np.int32)
    fresh = np.zeros((count, height), bool)
    for k, docs in enumerate(dealt):
        at = 0
        for doc in docs:
            n = len(texts[doc])
            context, ends = parts[doc] if parts else (0, True)
            target[k, at:at + n] = texts[doc]
            owner[k, at + context:at + n + ends] = doc
            fresh[k, at] = True
            at += n + 1
    source = np.concatenate([np.full((count, 1), end, np.int32), target[:, :-1]], axis=1)
    for t in range(0, height, steps):
        cut = slice(int((load > t).sum())), slice(t, t + steps)
        yield source[cut].T, target[cut].T, owner[cut].T, fresh[cut].T


def _sums(rows: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The keys, once each, and the sum of the rows of each."""
    order = np.argsort(keys)
    ordered = keys[order]
    first = np.flatnonzero(np.diff(ordered, prepend=-1))
    size = np.diff(first, append=len(keys))
    by_size = np.argsort(-size)
    first, size = first[by_size], size[by_size]
    total = rows.take(order[first], 0)
    upto = np.searchsorted(-size, -np.arange(1, REPEATS + 1))  # the keys with more than one row, than two, and so on
    many = int(upto[-1])
    for k in range(many):
        total[k] = rows.take(order[first[k]:first[k] + size[k]], 0).sum(axis=0)
    for nth, end in enumerate(upto[:-1], 1):  # the keys' second rows together, then their third ones
        if end <= many:
            break
        total[many:end] += rows.take(order[first[many:end] + nth], 0)
    return ordered[first], total


def recur(w: Weights, source: np.ndarray, fresh: np.ndarray, h: np.ndarray) -> tuple[np.ndarray, tuple[np.ndarray, ...]]:
    """The states of one window, and what its way back needs: the states before, both gates, the new part and its state's share."""
    x = w["words"].take(source, 0)
    states, before, new, part = np.empty((4, *source.shape, HIDDEN), x.dtype)
    gates = np.empty((*source.shape, 2 * HIDDEN), x.dtype)
    begins = fresh.any(axis=1)
    for t in range(len(source)):
        before[t] = h
        if begins[t]:
            before[t][fresh[t]] = 0
        u, g, n, h = before[t] @ w["state"], gates[t], new[t], states[t]
        np.add(x[t, :, :2 * HIDDEN], u[:, :2 * HIDDEN], out=g)
        g *= 0.5  # the logistic function by way of tanh
        np.tanh(g, out=g)
        g *= 0.5
        g += 0.5
        part[t] = u[:, 2 * HIDDEN:]
        np.multiply(g[:, :HIDDEN], part[t], out=n)
        n += x[t, :, 2 * HIDDEN:]
        np.tanh(n, out=n)
        np.subtract(before[t], n, out=h)
        h *= g[:, HIDDEN:]
        h += n
    return states, (before, gates, new, part)


def predict(w: Weights, classes: Classes, states: np.ndarray, target: np.ndarray,
            grads: Weights | None = None) -> tuple[np.ndarray, np.ndarray | None, np.ndarray | None]:
    """Log-probability (natural) of each target; with ``grads`` also the loss gradient by state and the questions asked."""
    number, edges, questions, depth = classes
    target = number[target]
    order = np.argsort(~depth[target], kind="stable")  # those with the most questions first
    states, target = states.take(order, 0), target[order]
    group = np.searchsorted(edges, target, "right") - 1
    rows = np.arange(len(target))
    d = states @ w["class"]
    d += w["class_bias"]
    score = d[rows, group]
    np.exp(d, out=d)  # weights never make it large
    whole = d @ np.ones(d.shape[1], d.dtype)
    score -= np.log(whole)
    if grads is not None:
        d *= (1 / whole)[:, None]
        d[rows, group] -= 1
        grads["class"][:], grads["class_bias"][:] = (d.T @ states).T, d.sum(axis=0)
        back = d @ w["class"].T
    upto = np.searchsorted(-depth[target].astype(int), -np.arange(len(questions)))
    asked, steps, by = [], [], []
    for turn, n in zip(questions, upto):
        if not n:
            break
        at, s = turn[target[:n]], states[:n]
        node = w["question"].take(at, 0)
        upper = target[:n] >= at
        x = np.einsum("ij,ij->i", s, node)
        x += w["question_bias"][at]
        sign = np.where(upper, x.dtype.type(-1), x.dtype.type(1))
        x *= sign
        np.minimum(x, 30, out=x)
        np.exp(x, out=x)
        x += 1
        score[:n] -= np.log(x)
        if grads is not None:
            step = (1 - 1 / x) * sign
            node *= step[:, None]
            back[:n] += node
            asked.append(at)
            steps.append(step)
            by.append(s * step[:, None])
    result = np.empty_like(score)
    result[order] = score
    if grads is None:
        return result, None, None
    unsorted = np.empty_like(back)
    unsorted[order] = back
    put = np.empty(0, np.int32)
    if asked:
        asked = np.concatenate(asked)
        put, total = _sums(np.concatenate(by), asked)
        grads["question"][put] = total
        grads["question_bias"][put] = np.bincount(asked, np.concatenate(steps))[put]
    return result, unsorted, put


def gradients(w: Weights, classes: Classes, source: np.ndarray, target: np.ndarray, owner: np.ndarray,
              fresh: np.ndarray, h: np.ndarray, g: Weights | None = None) -> tuple[Weights, np.ndarray, float, dict[str, np.ndarray]]:
    """Gradients over one window (not beyond it), its last state, its log-likelihood and, by weight, the rows in use.

    A given ``g`` is written over, but for the rows of words not read and questions not asked.
    """
    g = {k: np.zeros(v.shape, v.dtype) for k, v in w.items()} if g is None else g
    states, (before, gates, n, part) = recur(w, source, fresh, h)
    live = owner.ravel() >= 0
    score, back, put = predict(w, classes, states.reshape(-1, HIDDEN)[live], target.ravel()[live], g)
    out = np.zeros((source.size, HIDDEN), states.dtype)
    out[live] = back
    out = out.reshape(states.shape)
    r, z = gates[..., :HIDDEN], gates[..., HIDDEN:]
    kept, to_new, to_z, to_r = 1 - z, n * n, before - n, 1 - r
    np.subtract(1, to_new, out=to_new)
    to_new *= kept
    kept *= z
    to_z *= kept
    to_r *= r
    to_r *= part
    by_word, through = np.empty((2, *source.shape, 3 * HIDDEN), states.dtype)
    carried, begins, back_state = np.zeros_like(out[0]), fresh.any(axis=1), np.ascontiguousarray(w["state"].T)
    for t in reversed(range(len(source))):
        d, b = out[t], through[t]
        d += carried
        dn = by_word[t, :, 2 * HIDDEN:]
        np.multiply(d, to_new[t], out=dn)
        np.multiply(dn, to_r[t], out=b[:, :HIDDEN])
        np.multiply(d, to_z[t], out=b[:, HIDDEN:2 * HIDDEN])
        np.multiply(dn, r[t], out=b[:, 2 * HIDDEN:])
        carried = b @ back_state
        d *= z[t]
        carried += d
        if begins[t]:
            carried[fresh[t]] = 0
    by_word[..., :2 * HIDDEN] = through[..., :2 * HIDDEN]
    g["state"][:] = before.reshape(-1, HIDDEN).T @ through.reshape(-1, 3 * HIDDEN)
    seen, total = _sums(by_word.reshape(-1, 3 * HIDDEN), source.ravel())
    g["words"][seen] = total
    return g, states[-1], float(score.sum()), {"words": seen, "question": put, "question_bias": put}


def pieces(text: np.ndarray) -> list[tuple[np.ndarray, tuple[int, bool]]]:
    """A text in pieces for training, each with the number of words that are only context and whether it ends the text."""
    starts = range(0, max(len(text), 1), PIECE)
    return [(text[max(at - CONTEXT, 0):at + PIECE], (min(at, CONTEXT), at == starts[-1])) for at in starts]


class Trainer:
    """Truncated backpropagation with a step size for each weight that falls with its past gradients."""

    def __init__(self, weights: Weights, classes: Classes):
        self.weights, self.classes = {k: v.copy() for k, v in weights.items()}, classes
        self.past = {k: np.full_like(v, 1e-4) for k, v in weights.items()}
        self.buffers = {k: np.zeros_like(v) for k, v in weights.items()}
        self.tokens = 0

    def learn(self, texts: list[np.ndarray], end: int) -> None:
        h = np.zeros((LANES, HIDDEN), np.float32)
        runs = [piece for t in texts for piece in pieces(t)]
        for source, target, owner, fresh in lanes([r[0] for r in runs], end, parts=[r[1] for r in runs]):
            n = int((owner >= 0).sum())
            if not n:
                h = recur(self.weights, source, fresh, h[:source.shape[1]])[0][-1]
                continue
            g, h, _, used = gradients(self.weights, self.classes, source, target, owner, fresh, h[:source.shape[1]], self.buffers)
            for k, w in self.weights.items():
                rows = used.get(k)  # the others have no gradient
                step, past, now = (v if rows is None else v.take(rows, 0) for v in (g[k], self.past[k], w))
                step *= np.float32(128 / n)
                np.clip(step, -CLIP, CLIP, out=step)
                past += step * step
                step *= RATE
                step /= np.sqrt(past)
                now -= step
                if rows is not None:
                    self.past[k][rows], w[rows] = past, now
            self.tokens += n


def log_likelihood(weights: Weights, classes: Classes, texts: list[np.ndarray], end: int) -> np.ndarray:
    """Natural log-probability of each whole text and its end token."""
    total, h = np.zeros(len(texts)), np.zeros((LANES, HIDDEN), np.float32)
    waiting, held = [], 0

    def add() -> None:
        states, target, owner = (np.concatenate(c) for c in zip(*waiting))
        total[:] += np.bincount(owner, predict(weights, classes, states, target)[0], len(texts))

    for source, target, owner, fresh in lanes(texts, end, steps=SCORED_STEPS):
        states, _ = recur(weights, source, fresh, h[:source.shape[1]])
        h, live = states[-1], owner.ravel() >= 0
        waiting.append((states.reshape(-1, HIDDEN)[live], target.ravel()[live], owner.ravel()[live]))
        held += len(waiting[-1][1])
        if held >= PREDICTED:
            add()
            waiting, held = [], 0
    if held:
        add()
    return total
