"""Maximum-entropy models of a word's class, and of the word within it, given the words before.

Every word belongs to one of a few classes by how it ends. Features of the
history (the word before, and the endings of the words one to four places back)
each have one weight per class; a softmax over their sum gives the probability
of the next class. A second softmax, with weights for each of these features
and the word's class together, gives that of the word within the class. Words
have no bounded list, so each is hashed to one of the class's outputs; those that
share one divide its probability by their counts. All work is on numpy arrays of
many words at once.
"""

from __future__ import annotations

import numpy as np

from creditlake.llm.words import TextBlock, Words, mix

CLASSES = 32
END_CLASS = 0
WORD_ROWS, ENDING_ROWS, BACK = 8192, 1024, 4
ROWS = 1 + WORD_ROWS + BACK * ENDING_ROWS
#: Outputs of the second softmax, and all pairs of a class and an output.
OUTPUTS = 64
GROUPS = CLASSES * OUTPUTS
#: Weight rows of the second softmax: one for each class, the others hashed.
WITHIN_ROWS = 8192
STEP_SIZE = 1.0
#: Words of one gradient step; their scores fit a processor's cache.
BATCH_TOKENS = 4096
#: Stands for the end of a text, as a word.
END_HASH = np.uint64(0x5851F42D4C957F2D)


class Tokens:
    """The words of a block's texts, each text followed by one end."""

    def __init__(self, block: TextBlock, words: Words):
        counts = np.diff(words.offsets)
        self.offsets = np.concatenate([[0], np.cumsum(counts + 1)])
        self.rows = np.repeat(np.arange(block.size), counts + 1)
        inside = np.ones(self.offsets[-1], bool)
        inside[self.offsets[1:] - 1] = False
        self.hashes = np.full(len(inside), END_HASH)
        self.hashes[inside] = words.hashes
        code = np.zeros(len(words.starts), np.uint64)
        for k in (1, 2, 3):
            at = np.maximum(words.ends - k, words.starts)
            code = code * np.uint64(256) + (block.data[at] | 32).astype(np.uint64)
        self.endings = np.zeros(len(inside), np.int64)
        self.endings[inside] = 1 + (mix(code) % np.uint64(ENDING_ROWS - 1)).astype(np.int64)
        self.outputs = (self.hashes % np.uint64(OUTPUTS)).astype(np.int64)
        self.position = np.arange(len(inside)) - np.repeat(self.offsets[:-1], counts + 1)

    def history(self) -> np.ndarray:
        """The weight rows of each token's features, one column each; none reach into another text."""
        n = len(self.hashes)
        out = np.zeros((n, 1 + BACK), np.int32)
        before = np.flatnonzero(self.position >= 1)
        out[before, 0] = 1 + (self.hashes[before - 1] >> np.uint64(51)).astype(np.int64)
        for k in range(1, BACK + 1):
            at = np.flatnonzero(self.position >= k)
            out[at, k] = 1 + WORD_ROWS + (k - 1) * ENDING_ROWS + self.endings[at - k]
        return out


def within_class(history: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The second softmax's weight rows: the token's class, and it with each feature of the history."""
    pairs = mix((history.astype(np.uint64) * np.uint64(CLASSES)) + classes[:, None].astype(np.uint64))
    hashed = CLASSES + (pairs % np.uint64(WITHIN_ROWS - CLASSES)).astype(np.int32)
    return np.column_stack([classes.astype(np.int32), hashed])


def _scores(weights: np.ndarray, history: np.ndarray) -> np.ndarray:
    """The sum of each history's weights for every class or output, less the largest."""
    scores = weights.take(history[:, 0], axis=0)
    for k in range(1, history.shape[1]):
        scores += weights.take(history[:, k], axis=0)
    scores -= scores.max(axis=1, keepdims=True)
    return scores


def log_probabilities(weights: np.ndarray, history: np.ndarray, chosen: np.ndarray) -> np.ndarray:
    """Natural logarithm of the ``chosen`` class's or output's probability after each history."""
    scores = _scores(weights, history)
    own = scores[np.arange(len(chosen)), chosen]
    return own - np.log(np.exp(scores, out=scores).sum(axis=1))


class Trainer:
    """Gradient steps on a copy of the shared weights."""

    def __init__(self, weights: np.ndarray):
        self.weights = weights.copy()
        self.squares = np.full(len(weights), 1.0, np.float32)

    def learn(self, history: np.ndarray, classes: np.ndarray) -> None:
        for start in range(0, len(classes), BATCH_TOKENS):
            rows, own = history[start : start + BATCH_TOKENS], classes[start : start + BATCH_TOKENS]
            miss = _scores(self.weights, rows)
            np.exp(miss, out=miss)
            miss /= -miss.sum(axis=1, keepdims=True)
            miss[np.arange(len(own)), own] += 1
            for k in range(rows.shape[1]):
                order = np.argsort(rows[:, k])
                ordered = rows[order, k]
                first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]]))
                slope = np.add.reduceat(miss.take(order, axis=0), first, axis=0)
                touched = ordered[first]
                self.squares[touched] += np.einsum("ij,ij->i", slope, slope)
                self.weights[touched] += STEP_SIZE * slope / np.sqrt(self.squares[touched])[:, None]


def following(tokens: Tokens) -> np.ndarray:
    """How often each ending comes right after each other one."""
    at = np.flatnonzero(tokens.position >= 1)
    pairs = tokens.endings[at - 1] * ENDING_ROWS + tokens.endings[at]
    return np.bincount(pairs, minlength=ENDING_ROWS**2).reshape(ENDING_ROWS, ENDING_ROWS)


def outputs_of_endings(tokens: Tokens) -> np.ndarray:
    """How often words of each ending have each output."""
    return np.bincount(tokens.endings * OUTPUTS + tokens.outputs, minlength=ENDING_ROWS * OUTPUTS).reshape(ENDING_ROWS, OUTPUTS)


def first_within_weights(outputs: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """Weights by which every class's outputs are as probable as they are frequent."""
    weights = np.zeros((WITHIN_ROWS, OUTPUTS), np.float32)
    counts = np.zeros((CLASSES, OUTPUTS))
    np.add.at(counts, classes, outputs)
    weights[:CLASSES] = np.log((counts + 0.5) / (counts + 0.5).sum(axis=1, keepdims=True))
    return weights


def ending_classes(pairs: np.ndarray) -> np.ndarray:
    """The class of every ending; endings that keep the same company share one.

    The end of a text is alone in class ``END_CLASS``.
    """
    both = pairs + pairs.T
    seen = both.sum(axis=1)
    company = np.log1p(both * max(both.sum(), 1.0) / np.maximum(np.outer(seen, seen), 1.0))
    left, strength, _ = np.linalg.svd(company)
    places = left[:, :16] * strength[:16]
    places /= np.linalg.norm(places, axis=1, keepdims=True) + 1e-9
    centres = places[np.argsort(-seen, kind="stable")[: CLASSES - 1]].copy()
    for _ in range(25):
        nearest = ((centres**2).sum(axis=1) - 2 * places @ centres.T).argmin(axis=1)
        for k in np.unique(nearest):
            own = nearest == k
            centres[k] = np.average(places[own], axis=0, weights=seen[own] + 1e-9)
    classes = nearest + 1
    classes[0] = END_CLASS
    return classes
