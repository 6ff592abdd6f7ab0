"""Forward and backward passes of the one-layer LSTM models, and their optimisers, in NumPy.

Used inside Spark tasks: every shard of a training round runs these on its own
sentences or lanes, starting from the broadcast weights.
"""

from __future__ import annotations

import numpy as np

from ..models.lstm import sigmoid, times


def _outer_sum(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Sum over batch and time of outer products: a [B, T, X], b [B, T, Y] -> [X, Y] (one BLAS call)."""
    return a.reshape(-1, a.shape[-1]).T @ b.reshape(-1, b.shape[-1])


_PIECE = 1 << 15

PARAMS = [
    "embedding.weight",
    "lstm.weight_ih_l0",
    "lstm.weight_hh_l0",
    "lstm.bias_ih_l0",
    "lstm.bias_hh_l0",
    "linear.weight",
    "linear.bias",
]


def init_params(vocab: int, embed: int, hidden: int, outputs: int, seed: int, dtype=np.float32) -> dict:
    """Embedding N(0, 1); LSTM and linear weights uniform in +-1/sqrt(hidden).

    Training runs in float32 by default; float64 is available for gradient checks.
    """
    rng = np.random.default_rng(seed)
    k = 1.0 / np.sqrt(hidden)
    p = {
        "embedding.weight": rng.standard_normal((vocab, embed)),
        "lstm.weight_ih_l0": rng.uniform(-k, k, (4 * hidden, embed)),
        "lstm.weight_hh_l0": rng.uniform(-k, k, (4 * hidden, hidden)),
        "lstm.bias_ih_l0": rng.uniform(-k, k, 4 * hidden),
        "lstm.bias_hh_l0": rng.uniform(-k, k, 4 * hidden),
        "linear.weight": rng.uniform(-k, k, (outputs, hidden)),
        "linear.bias": rng.uniform(-k, k, outputs),
    }
    return {name: a.astype(dtype) for name, a in p.items()}


def loss_and_grads(p: dict, ids: np.ndarray, targets: np.ndarray, mask: np.ndarray, h0=None, c0=None):
    """Mean cross-entropy over masked positions of [batch, time] ids and its gradients.

    Returns (loss_sum, n_scored, n_correct, grads, (h_T, c_T)); gradients are of the
    mean loss. The carried-in state is treated as a constant (truncated history).
    """
    b, t = ids.shape
    hid = p["lstm.weight_hh_l0"].shape[1]
    w_ih, w_hh, w_lin = p["lstm.weight_ih_l0"], p["lstm.weight_hh_l0"], p["linear.weight"]
    x = p["embedding.weight"][ids]
    zx = times(x, w_ih.T) + p["lstm.bias_ih_l0"] + p["lstm.bias_hh_l0"]
    dt = w_hh.dtype
    h = np.zeros((b, hid), dtype=dt) if h0 is None else h0.astype(dt)
    c = np.zeros((b, hid), dtype=dt) if c0 is None else c0.astype(dt)
    hs = np.empty((b, t, hid), dtype=dt)
    cs = np.empty((b, t, hid), dtype=dt)
    gates = np.empty((b, t, 4 * hid), dtype=dt)
    h_prev = np.empty((b, t, hid), dtype=dt)
    c_prev = np.empty((b, t, hid), dtype=dt)
    for s in range(t):
        h_prev[:, s], c_prev[:, s] = h, c
        # With few rows, this order of the product is about twice as fast as h @ w_hh.T.
        z = zx[:, s] + (w_hh @ h.T).T
        i = sigmoid(z[:, :hid])
        f = sigmoid(z[:, hid : 2 * hid])
        g = np.tanh(z[:, 2 * hid : 3 * hid])
        o = sigmoid(z[:, 3 * hid :])
        c = f * c + i * g
        h = o * np.tanh(c)
        gates[:, s] = np.concatenate([i, f, g, o], axis=1)
        hs[:, s], cs[:, s] = h, c
    ds = times(hs, w_lin.T)
    ds += p["linear.bias"]
    m = mask.astype(dt)
    n = max(float(m.sum()), 1.0)
    n_correct = int(((ds.argmax(axis=2) == targets) & mask).sum())
    # From scores to probabilities to gradients in one array, the largest of all.
    ds -= ds.max(axis=2, keepdims=True)
    picked = np.take_along_axis(ds, targets[..., None], axis=2)[..., 0]
    np.exp(ds, out=ds)
    total = ds.sum(axis=2)
    loss_sum = float(((np.log(total) - picked) * m).sum())
    ds *= (m / (n * total))[..., None]
    np.put_along_axis(ds, targets[..., None], np.take_along_axis(ds, targets[..., None], axis=2) - (m / n)[..., None], axis=2)
    grads = {
        "linear.weight": _outer_sum(ds, hs),
        "linear.bias": ds.sum(axis=(0, 1)),
    }
    dh_out = times(ds, w_lin)
    w_back = np.ascontiguousarray(w_hh.T)
    dzs = np.empty((b, t, 4 * hid), dtype=dt)
    dh_next = np.zeros((b, hid), dtype=dt)
    dc_next = np.zeros((b, hid), dtype=dt)
    for s in range(t - 1, -1, -1):
        i, f, g, o = (gates[:, s, k * hid : (k + 1) * hid] for k in range(4))
        tc = np.tanh(cs[:, s])
        dh = dh_out[:, s] + dh_next
        do = dh * tc
        dc = dc_next + dh * o * (1.0 - tc * tc)
        di, dg, df = dc * g, dc * i, dc * c_prev[:, s]
        dc_next = dc * f
        dz = np.concatenate(
            [di * i * (1 - i), df * f * (1 - f), dg * (1 - g * g), do * o * (1 - o)], axis=1
        )
        dzs[:, s] = dz
        dh_next = (w_back @ dz.T).T
    grads["lstm.weight_hh_l0"] = _outer_sum(dzs, h_prev)
    grads["lstm.weight_ih_l0"] = _outer_sum(dzs, x)
    db = dzs.sum(axis=(0, 1))
    grads["lstm.bias_ih_l0"] = db
    grads["lstm.bias_hh_l0"] = db.copy()
    dx = times(dzs, w_ih)
    demb = np.zeros_like(p["embedding.weight"])
    np.add.at(demb, ids.ravel(), dx.reshape(-1, dx.shape[-1]))
    grads["embedding.weight"] = demb
    return loss_sum, int(m.sum()), n_correct, grads, (h, c)


def cell(z: np.ndarray, c):
    """Gates (i, f, g, o), cell state and output for input sums ``z`` [..., 4H] and the last cell state."""
    hid = z.shape[-1] // 4
    # sigmoid(x) = tanh(x / 2) / 2 + 1 / 2, so one tanh serves all four gates.
    half = np.full(4 * hid, 0.5, z.dtype)
    half[2 * hid : 3 * hid] = 1
    gates = np.tanh(z * half)
    gates *= half
    gates += 1 - half
    c = gates[..., hid : 2 * hid] * c + gates[..., :hid] * gates[..., 2 * hid : 3 * hid]
    return gates, c, gates[..., 3 * hid :] * np.tanh(c)


def reading_order(lengths: np.ndarray):
    """The tokens of several sentences as they are read side by side, without padding.

    All first tokens come first, the longest sentence's in front, then all second ones, and so on. Returns
    each token's sentence and position, where each step starts (and the last one ends), and which token has
    its turn instead if every sentence is read backward.
    """
    order = np.argsort(-lengths, kind="stable")
    sizes = lengths[order]
    step, at = np.nonzero(np.arange(sizes[0])[:, None] < sizes)
    starts = np.concatenate([[0], np.cumsum(np.bincount(step))])
    return order[at], step, starts, starts[sizes[at] - 1 - step] + at


def _product(x: np.ndarray, w: np.ndarray) -> np.ndarray:
    """``x @ w.T``; with few rows, the other order of the product is up to twice as fast."""
    return (w @ x.T).T if len(x) < 64 else x @ w.T


def read_forward(w_ih: np.ndarray, w_hh: np.ndarray, bias: np.ndarray, x: np.ndarray, starts: np.ndarray):
    """Outputs of an LSTM for inputs ``x`` [tokens, n] in reading order, and what ``read_back`` needs."""
    gates = x @ w_ih.T
    gates += bias
    hs, cs = np.empty((2, len(x), w_hh.shape[1]), gates.dtype)
    before = 0
    for start, end in zip(starts[:-1], starts[1:]):
        own, last = slice(start, end), slice(before, before + end - start)
        z = gates[own] + _product(hs[last], w_hh) if start else gates[own]
        gates[own], cs[own], hs[own] = cell(z, cs[last] if start else gates.dtype.type(0))
        before = start
    return hs, (x, hs, cs, gates)


def read_back(w_ih: np.ndarray, w_hh: np.ndarray, cache, dhs: np.ndarray, starts: np.ndarray):
    """Gradients of the inputs and the weights of ``read_forward`` from those of its outputs."""
    x, hs, cs, gates = cache
    hid = hs.shape[1]
    dzs = np.empty_like(gates)
    w_back = np.ascontiguousarray(w_hh.T)
    dh_next = dc_next = np.zeros((0, hid), gates.dtype)
    for k in range(len(starts) - 2, -1, -1):
        own = slice(starts[k], starts[k + 1])
        i, f, g, o = (gates[own, n * hid : (n + 1) * hid] for n in range(4))
        tc = np.tanh(cs[own])
        dh = dhs[own].copy()
        dh[: len(dh_next)] += dh_next
        dc = dh * o * (1 - tc * tc)
        dc[: len(dc_next)] += dc_next
        dz = dzs[own]
        dz[:, :hid] = dc * g * i * (1 - i)
        dz[:, 2 * hid : 3 * hid] = dc * i * (1 - g * g)
        dz[:, 3 * hid :] = dh * tc * o * (1 - o)
        dc_next = dc * f
        if k:
            dz[:, hid : 2 * hid] = dc_next * (1 - f) * cs[starts[k - 1] : starts[k - 1] + len(dz)]
            dh_next = _product(dz, w_back)
        else:
            dz[:, hid : 2 * hid] = 0
    sizes = np.diff(starts)
    later = np.arange(sizes[0], len(x))
    grads = {
        "weight_ih": dzs.T @ x,
        "weight_hh": dzs[later[0] :].T @ hs[later - np.repeat(sizes[:-1], sizes[1:])] if len(later) else np.zeros_like(w_hh),
        "bias_ih": dzs.sum(axis=0),
    }
    grads["bias_hh"] = grads["bias_ih"].copy()
    return dzs @ w_ih, grads


def _learn_words(p: dict, ids: np.ndarray, targets: np.ndarray, lr: float):
    """One SGD update of one model on the mean cross-entropy of words that are each read alone from zero state.

    Nothing recurs then, and the forget gate has nothing to forget: the recurrent weights and that gate get
    no gradient and are left out. Weights change in place. Returns what ``learn_sentences`` does, for one model.
    """
    if not len(ids):
        return 0.0, 0, 0
    emb, w_ih, w_out = (p[k] for k in ("embedding.weight", "lstm.weight_ih_l0", "linear.weight"))
    t, hid, dt = len(ids), w_out.shape[1], w_out.dtype
    own, rate, half = np.arange(t), dt.type(lr), dt.type(0.5)
    x = emb[ids]
    # Units come first and words last, so that every gate is one contiguous block.
    gates = np.empty((3, hid, t), dt)
    for gate, k in zip(gates, (0, 2, 3)):
        np.matmul(w_ih[k * hid : (k + 1) * hid], x.T, out=gate)
    gates += (p["lstm.bias_ih_l0"] + p["lstm.bias_hh_l0"]).reshape(4, hid, 1)[[0, 2, 3]]
    # As in ``cell``, one tanh serves all gates.
    gates[::2] *= half
    np.tanh(gates, out=gates)
    slopes = 1 - gates * gates
    slopes[::2] *= half * half
    gates[::2] *= half
    gates[::2] += half
    i, g, o = gates
    tc = np.tanh(i * g)
    h = o * tc
    scores = w_out @ h + p["linear.bias"][:, None]
    correct = int((scores.argmax(axis=0) == targets).sum())
    scores -= scores.max(axis=0)
    picked = scores[targets, own]
    ds = np.exp(scores)
    total = ds.sum(axis=0)
    loss = float((np.log(total) - picked).sum(dtype=np.float64))
    ds /= total * t
    ds[targets, own] -= dt.type(1 / t)
    ds *= rate

    dh = w_out.T @ ds
    dc = dh * (o - h * tc)
    slopes *= np.stack([g * dc, i * dc, tc * dh])
    w_out -= ds @ h.T
    p["linear.bias"] -= ds.sum(axis=1)
    dx = np.zeros((t, x.shape[1]), dt)
    for dz, k in zip(slopes, (0, 2, 3)):
        bias = dz.sum(axis=1)
        p["lstm.bias_ih_l0"][k * hid : (k + 1) * hid] -= bias
        p["lstm.bias_hh_l0"][k * hid : (k + 1) * hid] -= bias
        # In pieces that fit the processor's cache, so they are read from memory once.
        for at in range(0, hid, 256):
            w, part = w_ih[k * hid + at : k * hid + min(at + 256, hid)], dz[at : at + 256]
            dx += part.T @ w
            w -= part @ x
    np.subtract.at(emb, ids, dx)
    return loss, t, correct


def learn_sentences(p: dict, ids: np.ndarray, targets: np.ndarray, mask: np.ndarray, lr: float, context: bool = True):
    """One SGD update of several models side by side, each on the mean cross-entropy of its own sentence.

    Weights have a leading axis for the models; ids, targets and mask are [models, time]. Weights change in
    place, and a model whose mask is empty stays as it is. Without ``context`` each word is read alone from
    zero state, see ``_learn_words``. Returns the summed loss, the scored and the correct tokens of each
    model, measured before the update.
    """
    if not context:
        found = [_learn_words({k: w[i] for k, w in p.items()}, ids[i, own], targets[i, own], lr) for i, own in enumerate(mask)]
        return tuple(np.array(x) for x in zip(*found))
    emb, w_ih, w_hh, w_out = (p[k] for k in ("embedding.weight", "lstm.weight_ih_l0", "lstm.weight_hh_l0", "linear.weight"))
    (n, t), hid, dt = ids.shape, w_hh.shape[2], w_hh.dtype
    own = np.arange(n)[:, None]
    x = emb[own, ids]
    zx = x @ w_ih.transpose(0, 2, 1) + (p["lstm.bias_ih_l0"] + p["lstm.bias_hh_l0"])[:, None]
    zx = np.ascontiguousarray(zx.transpose(1, 0, 2))
    # Time comes first here; row s holds the state before step s.
    hs, cs = np.zeros((2, t + 1, n, hid), dt)
    gates = np.empty((t, n, 4 * hid), dt)
    for s in range(t):
        z = zx[s] + (w_hh @ hs[s][..., None])[..., 0] if s else zx[s]
        gates[s], cs[s + 1], hs[s + 1] = cell(z, cs[s])
    out = hs[1:].transpose(1, 0, 2)
    scores = out @ w_out.transpose(0, 2, 1) + p["linear.bias"][:, None]
    correct = ((scores.argmax(axis=2) == targets) & mask).sum(axis=1)
    scores -= scores.max(axis=2, keepdims=True)
    picked = np.take_along_axis(scores, targets[..., None], axis=2)[..., 0]
    np.exp(scores, out=scores)
    total = scores.sum(axis=2)
    loss = ((np.log(total) - picked) * mask).sum(axis=1, dtype=np.float64)
    scored = mask.sum(axis=1)
    share = (mask / np.maximum(scored, 1)[:, None]).astype(dt)
    ds = scores * (share / total)[..., None]
    ds[own, np.arange(t), targets] -= share

    i, f, g, o = (gates[..., k * hid : (k + 1) * hid] for k in range(4))
    tc = np.tanh(cs[1:])
    through = o * (1 - tc * tc)
    slopes = np.stack([g * i * (1 - i), cs[:-1] * f * (1 - f), i * (1 - g * g), tc * o * (1 - o)], axis=2)
    dh_out = (ds @ w_out).transpose(1, 0, 2)
    dz = np.empty((t, n, 4, hid), dt)
    dh_next = dc_next = dt.type(0)
    for s in range(t - 1, -1, -1):
        dh = dh_out[s] + dh_next
        dc = dc_next + dh * through[s]
        np.multiply(slopes[s, :, :3], dc[:, None], out=dz[s, :, :3])
        np.multiply(slopes[s, :, 3], dh, out=dz[s, :, 3])
        dc_next = dc * f[s]
        dh_next = (dz[s].reshape(n, 1, 4 * hid) @ w_hh)[:, 0] if s else None
    dz = dz.reshape(t, n, 4 * hid).transpose(1, 0, 2)
    dx = dz @ w_ih

    rate = dt.type(lr)
    for w, left, right in ((w_out, ds, out), (w_ih, dz, x), (w_hh, dz, hs[:-1].transpose(1, 0, 2))):
        left = (left * rate).transpose(0, 2, 1)
        # In pieces that fit the processor's cache, so large weights are read from memory once.
        for at in range(0, w.shape[1], 256):
            w[:, at : at + 256] -= left[:, at : at + 256] @ right
    p["linear.bias"] -= rate * ds.sum(axis=1)
    bias = rate * dz.sum(axis=1)
    p["lstm.bias_ih_l0"] -= bias
    p["lstm.bias_hh_l0"] -= bias
    np.subtract.at(emb, (own, ids), rate * dx)
    return loss, scored, correct


def clip_global_norm(grads: dict, max_norm: float | None) -> dict:
    """Scale all gradients in place so that their common norm is ``max_norm`` at most."""
    if not max_norm:
        return grads
    total = np.sqrt(sum(float(np.vdot(g, g)) for g in grads.values()))
    if total > max_norm:
        for g in grads.values():
            g *= g.dtype.type(max_norm / (total + 1e-6))
    return grads


def sgd_step(p: dict, grads: dict, state: dict, lr: float) -> None:
    for k, g in grads.items():
        p[k] -= (lr * g).astype(p[k].dtype)


def adam_step(p: dict, grads: dict, state: dict, lr: float, b1=0.9, b2=0.999, eps=1e-8) -> None:
    """Adam with bias correction; ``state`` holds m, v per parameter and the step count.

    Everything is updated in place, in pieces that fit the processor's cache, so each number is read
    from memory once.
    """
    state["step"] = state.get("step", 0) + 1
    step = state["step"]
    rate, scale = lr / (1 - b1**step), 1 / np.sqrt(1 - b2**step)
    for k, g in grads.items():
        m = state.setdefault("m:" + k, np.zeros_like(p[k]))
        v = state.setdefault("v:" + k, np.zeros_like(p[k]))
        flat = [np.ravel(np.ascontiguousarray(x)) for x in (p[k], g.astype(p[k].dtype, copy=False), m, v)]
        buffer = np.empty(min(_PIECE, flat[0].size), flat[0].dtype)
        for at in range(0, flat[0].size, _PIECE):
            own, grad, mean, square = (x[at : at + _PIECE] for x in flat)
            new = buffer[: len(own)]
            mean *= b1
            mean += np.multiply(grad, 1 - b1, out=new)
            square *= b2
            np.multiply(grad, grad, out=new)
            new *= 1 - b2
            square += new
            np.sqrt(square, out=new)
            new *= scale
            new += eps
            np.divide(mean, new, out=new)
            new *= rate
            own -= new


def predict(p: dict, ids: np.ndarray, h0=None, c0=None):
    """Log-probabilities [batch, time, K] and the final state."""
    from ..models.lstm import hidden_states, output_log_probs

    hs, h, c = hidden_states(p, ids, h0, c0)
    return output_log_probs(p, hs), (h, c)
