"""Training kernels and the distributed training loop."""

import numpy as np

from wordloom.training import kernels


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    p = kernels.init_params(8, 3, 4, 5, seed=1, dtype=np.float64)
    ids = rng.integers(0, 8, (2, 6))
    tg = rng.integers(0, 5, (2, 6))
    mask = np.ones_like(ids, dtype=bool)
    mask[1, 4:] = False
    h0 = rng.standard_normal((2, 4)) * 0.1
    c0 = rng.standard_normal((2, 4)) * 0.1

    def loss(q):
        ls, n, _, _, _ = kernels.loss_and_grads(q, ids, tg, mask, h0, c0)
        return ls / n

    _, _, _, g, _ = kernels.loss_and_grads(p, ids, tg, mask, h0, c0)
    eps = 1e-6
    for name in kernels.PARAMS:
        flat = p[name].ravel()
        for idx in rng.choice(len(flat), size=min(5, len(flat)), replace=False):
            old = flat[idx]
            flat[idx] = old + eps
            up = loss(p)
            flat[idx] = old - eps
            down = loss(p)
            flat[idx] = old
            assert abs((up - down) / (2 * eps) - g[name].ravel()[idx]) < 1e-6, name


def test_overfits_a_tiny_corpus():
    p = kernels.init_params(6, 4, 8, 3, seed=2)
    ids = np.array([[0, 1, 2, 3], [4, 5, 1, 0]])
    tg = np.array([[0, 1, 2, 0], [1, 1, 2, 0]])
    state = {}
    for _ in range(300):
        _, _, _, g, _ = kernels.loss_and_grads(p, ids, tg, np.ones_like(ids, dtype=bool))
        kernels.adam_step(p, g, state, 0.05)
    ls, n, correct, _, _ = kernels.loss_and_grads(p, ids, tg, np.ones_like(ids, dtype=bool))
    assert correct == n and ls / n < 0.1


def test_models_side_by_side_learn_as_each_alone():
    rng = np.random.default_rng(0)
    alone = [kernels.init_params(10, 3, 4, 4, seed, dtype=np.float64) for seed in range(3)]
    ids, targets = rng.integers(0, 10, (3, 7)), rng.integers(0, 4, (3, 7))
    lengths = [7, 4, 0]
    mask = np.arange(7) < np.array(lengths)[:, None]
    for context, shape in ((True, (1, -1)), (False, (-1, 1))):
        together = {k: np.stack([p[k] for p in alone]) for k in alone[0]}
        stats = kernels.learn_sentences(together, ids, targets, mask, 0.1, context)
        for i, n in enumerate(lengths):
            want = {k: v.copy() for k, v in alone[i].items()}
            if n:
                x, y = ids[i, :n].reshape(shape), targets[i, :n].reshape(shape)
                loss, _, correct, g, _ = kernels.loss_and_grads(want, x, y, np.ones_like(x, dtype=bool))
                kernels.sgd_step(want, g, {}, 0.1)
                assert np.allclose([s[i] for s in stats], [loss, n, correct])
            assert all(np.allclose(together[k][i], want[k], atol=1e-12) for k in want)


def test_words_read_alone_need_neither_recurrent_nor_forget_weights():
    whole = {k: v[None] for k, v in kernels.init_params(10, 3, 4, 4, 0, dtype=np.float64).items()}
    less = {k: v.copy() for k, v in whole.items()}
    less["lstm.weight_hh_l0"][:] = np.nan
    for name in ("lstm.weight_ih_l0", "lstm.bias_ih_l0", "lstm.bias_hh_l0"):
        less[name][:, 4:8] = np.nan
    words = np.array([[1, 2, 1]]), np.array([[3, 0, 1]]), np.array([[True, True, False]])
    stats = [kernels.learn_sentences(p, *words, 0.1, context=False) for p in (whole, less)]
    assert np.array_equal(*stats) and stats[0][1] == 2
    assert all(((a == b) | np.isnan(b)).all() for a, b in zip(whole.values(), less.values()))
    assert not np.isnan(less["embedding.weight"]).any() and not np.isnan(less["linear.weight"]).any()
