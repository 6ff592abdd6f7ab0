"""The one-layer LSTM shared by the taggers and the language model, in NumPy.

Gates are stacked ``i, f, g, o``; ``h`` and ``c`` start at zero:

    z  = W_ih x + b_ih + W_hh h + b_hh
    c' = sigmoid(f) * c + sigmoid(i) * tanh(g)
    h' = sigmoid(o) * tanh(c')
    s  = linear.weight h' + linear.bias,   log_probs = s - logsumexp(s)

These functions run inside Spark tasks (``mapInPandas``) on Arrow batches: a batch of
sentences is padded to its longest member and advanced one time step at a time for
all of them together. Each sentence starts from zero state, so results never depend
on which sentences share a batch.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np


def sigmoid(x):
    return 0.5 * (1.0 + np.tanh(0.5 * x))


def times(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """``x @ w`` for x of [batch, time, n], as one product and not one per sentence."""
    return (x.reshape(-1, x.shape[-1]) @ w).reshape(*x.shape[:-1], w.shape[1])


def log_softmax(s: np.ndarray) -> np.ndarray:
    m = s.max(axis=-1, keepdims=True)
    z = s - m
    return z - np.log(np.exp(z).sum(axis=-1, keepdims=True))


def lstm_step(p: dict, zx: np.ndarray, h: np.ndarray, c: np.ndarray):
    """One time step for a batch; ``zx`` is the precomputed input projection."""
    hidden = h.shape[-1]
    z = zx + h @ p["lstm.weight_hh_l0"].T
    # exp is much faster than tanh in double precision: sigmoid(x) = 1 / (1 + exp(-x)), tanh(x) = 2 sigmoid(2x) - 1.
    z[:, 2 * hidden : 3 * hidden] *= 2
    with np.errstate(over="ignore"):
        gates = 1 / (1 + np.exp(-z))
        i, f, g, o = (gates[:, k * hidden : (k + 1) * hidden] for k in range(4))
        c = f * c + i * (2 * g - 1)
        h = o * (2 / (1 + np.exp(-2 * c)) - 1)
    return h, c


def input_projection(p: dict, ids: np.ndarray) -> np.ndarray:
    """``W_ih x + b_ih + b_hh`` for every id of a [batch, time] array."""
    x = p["embedding.weight"][ids]
    return times(x, p["lstm.weight_ih_l0"].T) + p["lstm.bias_ih_l0"] + p["lstm.bias_hh_l0"]


def hidden_states(p: dict, ids: np.ndarray, h=None, c=None):
    """Run a [batch, time] id array from the given (or zero) state; returns all h and the last state."""
    b, t = ids.shape
    w_hh = p["lstm.weight_hh_l0"]
    hidden, dt = w_hh.shape[1], w_hh.dtype
    # State kept in the weights' dtype: mixing dtypes would copy W_hh on every step.
    h = np.zeros((b, hidden), dtype=dt) if h is None else h.astype(dt, copy=False)
    c = np.zeros((b, hidden), dtype=dt) if c is None else c.astype(dt, copy=False)
    zx = input_projection(p, ids)
    out = np.empty((b, t, hidden), dtype=dt)
    for step in range(t):
        h, c = lstm_step(p, zx[:, step], h, c)
        out[:, step] = h
    return out, h, c


def output_log_probs(p: dict, hs: np.ndarray) -> np.ndarray:
    return log_softmax(times(hs, p["linear.weight"].T) + p["linear.bias"])


def _forward_log_probs(p: dict, ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    return output_log_probs(p, hidden_states(p, ids)[0])


def score_sentences(
    p: dict,
    sentences: list[np.ndarray],
    max_tokens: int = 4_096,
    log_probs: Callable[[dict, np.ndarray, np.ndarray], np.ndarray] = _forward_log_probs,
) -> list[np.ndarray]:
    """Log-probabilities [length, K] for each id sequence, each read alone from zero state.

    ``log_probs`` scores a padded [batch, time] array of ids, given the weights and each row's length.
    Sentences are sorted by length and cut into groups whose padded size stays under
    ``max_tokens``, so one long sentence never pads a whole batch. The states and gates of a group are in
    memory together: with two layers of 128 units in both directions, 40 KB per token.
    """
    order = sorted(range(len(sentences)), key=lambda i: len(sentences[i]))
    out: list = [None] * len(sentences)
    start = 0
    while start < len(order):
        longest = max(len(sentences[order[start]]), 1)
        end = start + 1
        while end < len(order):
            longest_next = max(len(sentences[order[end]]), 1)
            if longest_next * (end - start + 1) > max_tokens:
                break
            longest = longest_next
            end += 1
        group = order[start:end]
        ids = np.zeros((len(group), longest), dtype=np.int64)
        for r, i in enumerate(group):
            ids[r, : len(sentences[i])] = sentences[i]
        lp = log_probs(p, ids, np.array([len(sentences[i]) for i in group]))
        for r, i in enumerate(group):
            out[i] = lp[r, : len(sentences[i])]
        start = end
    return out


# ------------------------------------------------------------ reproducible draws

_M1 = np.uint64(0xBF58476D1CE4E5B9)
_M2 = np.uint64(0x94D049BB133111EB)
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)


def _mix(x: np.ndarray) -> np.ndarray:
    """SplitMix64 finaliser on uint64 arrays (wrapping arithmetic)."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * _M1
        x = (x ^ (x >> np.uint64(27))) * _M2
        return x ^ (x >> np.uint64(31))


def uniforms(seed: int, keys: np.ndarray, step: int) -> np.ndarray:
    """Uniform (0, 1) values fixed by (seed, key, step): the same on any partitioning."""
    with np.errstate(over="ignore"):
        x = np.uint64(seed & 0xFFFFFFFFFFFFFFFF) * _GOLDEN
        x = _mix(x + keys.astype(np.uint64) * _M1 + np.uint64(step & 0xFFFFFFFFFFFFFFFF) * _M2 + _GOLDEN)
        x = _mix(x)
    return ((x >> np.uint64(11)).astype(np.float64) + 0.5) / float(1 << 53)


def draw(log_probs: np.ndarray, u: np.ndarray) -> np.ndarray:
    """Inverse-CDF draw of one id per row from log-probabilities (exact distribution)."""
    p = np.exp(log_probs.astype(np.float64))
    cdf = np.cumsum(p, axis=1)
    cdf /= cdf[:, -1:]
    idx = (cdf < u[:, None]).sum(axis=1)
    return np.minimum(idx, log_probs.shape[1] - 1)


def draw_scored(scores: np.ndarray, u: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
    """As ``draw``, but from scores that are not normalised yet; also returns the drawn id's log-probability.

    ``width`` divides the number of scores. A draw picks a group of so many ids first and then one of the
    group, so only the groups' sums are added up one after the other.
    """
    rows = np.arange(len(scores))
    scores -= scores.max(axis=1, keepdims=True)
    weights = np.exp(scores).reshape(-1, width)
    ends = np.cumsum((weights @ np.ones(width, scores.dtype)).reshape(len(scores), -1), axis=1, dtype=np.float64)
    aim = u * ends[:, -1]
    group = np.minimum(np.count_nonzero(ends < aim[:, None], axis=1), ends.shape[1] - 1)
    own = np.cumsum(weights[rows * ends.shape[1] + group], axis=1, dtype=np.float64)
    # Within the group, on the scale of its own sum, so that rounding never points past its end.
    before = np.where(group > 0, ends[rows, group - 1], 0)
    aim = (aim - before) / (ends[rows, group] - before) * own[:, -1]
    drawn = group * width + np.count_nonzero(own < np.minimum(aim, own[:, -1])[:, None], axis=1)
    return drawn, scores[rows, drawn] - np.log(ends[:, -1])


def draw_words(p: dict, h: np.ndarray, c: np.ndarray, keys: np.ndarray, n_words: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Draw ``n_words`` ids per row from the given state on, each read before the next, and the sum of their log-probabilities."""
    out, total = np.empty((len(keys), n_words), dtype=np.int64), np.zeros(len(keys))
    # Every word is read many times, so its share of the gates is worked out once.
    read = input_projection(p, np.arange(len(p["embedding.weight"]))[:, None])[:, 0] if n_words > 1 else None
    # Ids that fill up the last group have no weight and are never drawn.
    v = len(p["linear.weight"])
    width = int(np.ceil(np.sqrt(v)))
    w_out = np.pad(p["linear.weight"], ((0, -v % width), (0, 0))).T.copy()
    bias = np.pad(p["linear.bias"], (0, -v % width), constant_values=-np.inf)
    for step in range(n_words):
        if step:
            h, c = lstm_step(p, read[out[:, step - 1]], h, c)
        out[:, step], log_prob = draw_scored(h @ w_out + bias, uniforms(seed, keys, step), width)
        total += log_prob
    return out, total


def _zero_state(p: dict, rows: int) -> tuple[np.ndarray, np.ndarray]:
    w_hh = p["lstm.weight_hh_l0"]
    return np.zeros((rows, w_hh.shape[1]), w_hh.dtype), np.zeros((rows, w_hh.shape[1]), w_hh.dtype)


def generate(p: dict, sample_ids: np.ndarray, n_words: int, seed: int) -> np.ndarray:
    """[samples, n_words] ids: a uniformly drawn first input (not emitted), then each draw fed back."""
    v = p["embedding.weight"].shape[0]
    first = np.minimum((uniforms(seed, sample_ids, -1) * v).astype(np.int64), v - 1)
    h, c = lstm_step(p, input_projection(p, first[:, None])[:, 0], *_zero_state(p, len(sample_ids)))
    return draw_words(p, h, c, sample_ids, n_words, seed)[0]


def complete(p: dict, texts: list[np.ndarray], keys: np.ndarray, n_words: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Read each id sequence from zero state, then draw ``n_words`` ids that follow it (see ``draw_words``)."""
    lengths = np.array([len(t) for t in texts])
    order = np.argsort(-lengths, kind="stable")
    h, c = _zero_state(p, len(texts))
    for step in range(lengths.max(initial=0)):
        # Longest first, so the sequences that go on are always the first ones.
        n = int((lengths > step).sum())
        ids = np.array([[texts[i][step]] for i in order[:n]])
        h[:n], c[:n] = lstm_step(p, input_projection(p, ids)[:, 0], h[:n], c[:n])
    back = np.argsort(order)
    return draw_words(p, h[back], c[back], keys, n_words, seed)
