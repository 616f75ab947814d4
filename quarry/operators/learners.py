"""Bandit learners and the candidate-scoring kernel, in NumPy.

These run inside Spark tasks (``mapInPandas``) on Arrow batches.  A learner
keeps sufficient statistics per catalogue article; ``freeze`` turns them into
a scoring model that is small (a few numbers per article) and is shipped to
tasks as a broadcast variable.

Choosing: among the *known* candidates (those in the catalogue) the highest
score wins; scores equal to 9 decimal places tie and the earliest position
wins.  An event without a known candidate gets no pick.
"""

from __future__ import annotations

import copy
import math

import numpy as np

DIM = 6          # features per visitor and per article
HYB = DIM * DIM  # length of the visitor-article product vector z
TIE_DECIMALS = 9


def outer_z(x: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Row-wise flattened outer products x_i v_k, i-major: (n, 6) x (n, 6) -> (n, 36)."""
    return (x[:, :, None] * v[:, None, :]).reshape(len(x), HYB)


class Catalogue:
    """Sorted article ids with their feature vectors, for id lookups."""

    def __init__(self, ids, features=None):
        ids = np.asarray(ids, dtype=np.int64)
        order = np.argsort(ids, kind="stable")
        self.ids = ids[order]
        self.features = None if features is None else np.asarray(features, dtype=np.float64)[order]

    def __len__(self):
        return len(self.ids)

    def part(self, at: np.ndarray) -> "Catalogue":
        """The articles at the indexes ``at`` alone."""
        return Catalogue(self.ids[at], None if self.features is None else self.features[at])

    def lookup(self, values: np.ndarray) -> np.ndarray:
        """Index of each value in the catalogue, -1 when unknown."""
        values = np.asarray(values, dtype=np.int64)
        if len(self.ids) == 0:
            return np.full(len(values), -1, dtype=np.int64)
        idx = np.searchsorted(self.ids, values)
        idx_c = np.minimum(idx, len(self.ids) - 1)
        return np.where(self.ids[idx_c] == values, idx_c, -1)


# ---- frozen scoring models: score(rows, idx, X) for candidate article indexes ----

class TableScores:
    """A fixed score per article (UCB1)."""

    def __init__(self, scores):
        self.scores = np.asarray(scores, dtype=np.float64)

    def score(self, rows, idx, X):
        return self.scores[idx]


def confidence_scores(rows, idx, X, lin, quad, alpha):
    """lin_j . x + alpha sqrt(x^T quad_j x) of visitor rows[i] and article idx[i], for each i.

    Visitors who come one after another are offered much the same articles, so all visitors are scored for all of these
    at once where that is less work than to copy an article's matrix for every candidate.  Articles with equal numbers,
    such as those not learned yet, share one score, so that they tie exactly.
    """
    used = np.zeros(len(lin), dtype=bool)
    used[idx] = True
    models, which = np.unique(np.hstack([lin[used], quad[used].reshape(-1, HYB)]), axis=0, return_inverse=True)
    if len(models) * len(X) > 16 * len(idx):
        x = X[rows]
        q, mean = np.einsum("ni,nij,nj->n", x, quad[idx], x), np.einsum("ni,ni->n", lin[idx], x)
        return mean + alpha * np.sqrt(np.maximum(q, 0.0))
    scores = X @ models[:, :DIM].T + alpha * np.sqrt(np.maximum(outer_z(X, X) @ models[:, DIM:].T, 0.0))
    column = np.zeros(len(lin), dtype=np.int64)
    column[used] = which.ravel()
    return scores[rows, column[idx]]


class LinUCBScores:
    """Disjoint LinUCB: theta_j . x + alpha sqrt(x^T A_j^-1 x)."""

    def __init__(self, a_inv, theta, alpha):
        self.a_inv, self.theta, self.alpha = a_inv, theta, alpha

    def score(self, rows, idx, X):
        return confidence_scores(rows, idx, X, self.theta, self.a_inv, self.alpha)


class HybridScores:
    """Hybrid LinUCB (shared beta over z = x (x) v, per-article theta).

    score_j(x) = z.beta + x.theta_j + alpha sqrt(x^T A_j^-1 x + u^T A0^-1 u),
    u = z - B_j^T A_j^-1 x.  Because z is linear in x for a fixed article, the
    score equals lin_j . x + alpha sqrt(x^T S_j x) with a 6-vector lin_j and
    a 6 x 6 matrix S_j per article, which are computed once here; scoring a
    candidate then costs as much as in disjoint LinUCB.
    """

    def __init__(self, a_inv, theta, bt_a_inv, beta, a0_inv, v, alpha):
        self.theta, self.beta, self.alpha = theta, beta, alpha
        k = len(v)
        a0r = a0_inv.reshape(DIM, DIM, DIM, DIM)                           # [i, k, i', k']
        g = np.einsum("jz,zy->jy", outer_z(v, v), a0r.transpose(1, 3, 0, 2).reshape(HYB, HYB)).reshape(k, DIM, DIM)  # z^T A0^-1 z = x^T G_j x
        q = a0_inv @ bt_a_inv                                              # A0^-1 M_j
        h = np.einsum("jk,jikl->jil", v, q.reshape(k, DIM, DIM, DIM))      # z^T A0^-1 M_j x = x^T H_j x
        p = bt_a_inv.transpose(0, 2, 1) @ q                                # x^T M_j^T A0^-1 M_j x
        self.quad = a_inv + g - h - np.transpose(h, (0, 2, 1)) + p
        self.lin = theta + np.einsum("ik,jk->ji", beta.reshape(DIM, DIM), v)

    def score(self, rows, idx, X):
        return confidence_scores(rows, idx, X, self.lin, self.quad, self.alpha)


def hybrid_score_direct(x, j, a_inv, theta, bt_a_inv, beta, a0_inv, v, alpha):
    """The hybrid score of article index j for one visitor, straight from the formula."""
    z = np.outer(x, v[j]).ravel()
    u = z - bt_a_inv[j] @ x
    return float(z @ beta + theta[j] @ x + alpha * np.sqrt(max(x @ a_inv[j] @ x + u @ a0_inv @ u, 0.0)))


class ProductMargin:
    """Linear classifier margin over z = x (x) v: w . z + b."""

    def __init__(self, w, b, v):
        self.W = np.asarray(w, dtype=np.float64).reshape(DIM, DIM)
        self.b, self.v = float(b), v

    def score(self, rows, idx, X):
        return np.einsum("ni,ni->n", X[rows] @ self.W, self.v[idx]) + self.b


# ---- the choosing kernel --------------------------------------------------------

def flatten_candidates(cands) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(values, row, pos) of every candidate of a batch; pos is 1-based."""
    lens = np.fromiter((0 if c is None else len(c) for c in cands), dtype=np.int64, count=len(cands))
    total = int(lens.sum())
    if total == 0:
        e = np.zeros(0, dtype=np.int64)
        return e, e, e
    values = np.concatenate([np.asarray(c, dtype=np.int64) for c in cands if c is not None and len(c)])
    row = np.repeat(np.arange(len(cands)), lens)
    starts = np.repeat(np.cumsum(lens) - lens, lens)
    pos = np.arange(total) - starts + 1
    return values, row, pos


def choose(cands, X, catalogue: Catalogue, model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best known candidate per row of Python lists: (has_pick, chosen, score)."""
    values, row, pos = flatten_candidates(cands)
    lens = np.bincount(row, minlength=len(cands)) if len(row) else np.zeros(len(cands), dtype=np.int64)
    offsets = np.concatenate([[0], np.cumsum(lens)]).astype(np.int64)
    return choose_prepared(prepare(offsets, values, np.ones(len(values), dtype=bool), catalogue), X, model)


def features_matrix(features) -> np.ndarray:
    if len(features) == 0:
        return np.zeros((0, DIM))
    return np.stack([np.asarray(f, dtype=np.float64) for f in features])


# ---- learners: sufficient statistics, updates and frozen models -------------------

class Learner:
    """What learners share: their numbers for each article are arrays in the order of the catalogue.

    ``score`` uses all that a learner knows now and costs only as much as the candidates it is asked for, while ``freeze``
    works out the whole catalogue.
    """

    per_article: tuple[str, ...] = ()

    def part(self, at: np.ndarray):
        """A learner of the articles ``at`` (catalogue indexes in order) alone, with all that this one knows of them."""
        own = copy.copy(self)
        own.cat = self.cat.part(at)
        for name in self.per_article:
            setattr(own, name, getattr(self, name)[at])
        return own

    def take_over(self, part) -> None:
        """Replace what this learner knows of the articles of ``part``, which has learned more."""
        at = self.cat.lookup(part.cat.ids)
        for name, value in vars(part).items():
            if name in self.per_article:
                getattr(self, name)[at] = value
            elif name != "cat":
                setattr(self, name, value)


class UCB1Learner(Learner):
    """UCB1 over the catalogue: score = clicks/n + sqrt(2 ln t / n), infinite when n = 0."""

    name = "ucb1"
    ignores_visitor = True
    per_article = ("n", "clicks")

    def __init__(self, catalogue: Catalogue):
        self.cat = catalogue
        self.n = np.zeros(len(catalogue))
        self.clicks = np.zeros(len(catalogue))
        self.total = 0.0  # pulls of all articles, t in the bound

    @staticmethod
    def article_stats(cat, idx, X, r):
        """Per matched event: n, clicks."""
        return np.stack([np.ones(len(idx)), r], axis=1)

    @staticmethod
    def shared_stats(cat, idx, X, r):
        return None

    def absorb(self, idx, sums, shared=None):
        self.n[idx] += sums[:, 0]
        self.clicks[idx] += sums[:, 1]
        self.total += float(sums[:, 0].sum())

    def scores(self):
        t = self.n.sum()
        with np.errstate(divide="ignore", invalid="ignore"):
            s = self.clicks / self.n + np.sqrt(2.0 * math.log(t) / self.n) if t > 0 else np.full(len(self.n), np.inf)
        return np.where(self.n > 0, s, np.inf)

    def freeze(self):
        return TableScores(self.scores())

    # sequential use: score candidates now, learn from one match
    def score(self, rows, idx, X):
        n = self.n[idx]
        if self.total <= 0:
            return np.full(len(n), np.inf)
        with np.errstate(divide="ignore", invalid="ignore"):
            s = self.clicks[idx] / n + np.sqrt(2.0 * math.log(self.total) / n)
        return np.where(n > 0, s, np.inf)

    def update_one(self, j, x, r):
        """Learn from a match; true if scores change."""
        self.n[j] += 1
        self.clicks[j] += r
        self.total += 1.0
        return True


class LinUCBLearner(Learner):
    """Disjoint LinUCB: per article A = I + sum x x^T and b = sum r x.

    ``refresh_every`` > 0 recomputes an article's inverse and theta only
    after every that-many matches of it (sequential use); 0 means the model
    always reflects all statistics.
    """

    name = "linucb"
    ignores_visitor = False
    per_article = ("A", "b", "m", "a_inv", "theta")

    def __init__(self, catalogue: Catalogue, alpha: float, refresh_every: int = 0):
        k = len(catalogue)
        self.cat, self.alpha, self.refresh_every = catalogue, alpha, refresh_every
        self.A = np.tile(np.eye(DIM), (k, 1, 1))
        self.b = np.zeros((k, DIM))
        self.m = np.zeros(k, dtype=np.int64)
        self.a_inv = np.tile(np.eye(DIM), (k, 1, 1))
        self.theta = np.zeros((k, DIM))

    @staticmethod
    def article_stats(cat, idx, X, r):
        """Per matched event: 1, x x^T (36), r x (6)."""
        xx = (X[:, :, None] * X[:, None, :]).reshape(len(X), HYB)
        return np.concatenate([np.ones((len(X), 1)), xx, r[:, None] * X], axis=1)

    @staticmethod
    def shared_stats(cat, idx, X, r):
        return None

    def absorb(self, idx, sums, shared=None):
        self.m[idx] += sums[:, 0].astype(np.int64)
        self.A[idx] += sums[:, 1:1 + HYB].reshape(-1, DIM, DIM)
        self.b[idx] += sums[:, 1 + HYB:]
        self._refresh(idx)

    def _refresh(self, idx=None):
        if idx is None:
            self.a_inv = np.linalg.inv(self.A)
            self.theta = np.einsum("kij,kj->ki", self.a_inv, self.b)
        else:
            self.a_inv[idx] = np.linalg.inv(self.A[idx])
            self.theta[idx] = np.einsum("...ij,...j->...i", self.a_inv[idx], self.b[idx])

    def freeze(self):
        self._refresh()
        return LinUCBScores(self.a_inv.copy(), self.theta.copy(), self.alpha)

    def score(self, rows, idx, X):
        return LinUCBScores(self.a_inv, self.theta, self.alpha).score(rows, idx, X)

    def update_one(self, j, x, r):
        """Learn from a match; true if scores change."""
        self.A[j] += np.outer(x, x)
        self.b[j] += r * x
        self.m[j] += 1
        if self.refresh_every > 0 and self.m[j] % self.refresh_every:
            return False
        self._refresh(j)
        return True


class HybridLearner(Learner):
    """Hybrid LinUCB (Li et al. 2010, Algorithm 2) in batch form.

    Per article A = I + sum x x^T, B = sum x z^T, b = sum r x; shared
    sum z z^T and sum r z, with z the 36 products x_i v_k of the visitor and
    article features.
    """

    name = "hybrid"
    ignores_visitor = False
    per_article = ("A", "B", "b")

    def __init__(self, catalogue: Catalogue, alpha: float):
        k = len(catalogue)
        self.cat, self.alpha = catalogue, alpha
        self.A = np.tile(np.eye(DIM), (k, 1, 1))
        self.B = np.zeros((k, DIM, HYB))
        self.b = np.zeros((k, DIM))
        self.zz = np.zeros((HYB, HYB))
        self.rz = np.zeros(HYB)
        self.own = np.zeros((HYB, HYB + 1))  # sum of B^T A^-1 (B, b), the part that articles explain by themselves

    @staticmethod
    def article_stats(cat, idx, X, r):
        """Per matched event: x x^T (36), x z^T (216), r x (6)."""
        z = outer_z(X, cat.features[idx])
        xx = (X[:, :, None] * X[:, None, :]).reshape(len(X), HYB)
        xz = (X[:, :, None] * z[:, None, :]).reshape(len(X), DIM * HYB)
        return np.concatenate([xx, xz, r[:, None] * X], axis=1)

    @staticmethod
    def shared_stats(cat, idx, X, r):
        """Per matched event: z z^T (1296), r z (36)."""
        z = outer_z(X, cat.features[idx])
        zz = (z[:, :, None] * z[:, None, :]).reshape(len(X), HYB * HYB)
        return np.concatenate([zz, r[:, None] * z], axis=1)

    @staticmethod
    def grouped_stats(cat, idx, X, r):
        """(articles, per-article sums, shared sums) by matrix products, without per-event outer products."""
        z = outer_z(X, cat.features[idx])
        uniq, inv = np.unique(idx, return_inverse=True)
        sums = np.zeros((len(uniq), HYB + DIM * HYB + DIM))
        order = np.argsort(inv, kind="stable")
        bounds = np.searchsorted(inv[order], np.arange(len(uniq) + 1))
        for g in range(len(uniq)):
            sel = order[bounds[g]:bounds[g + 1]]
            xg, zg, rg = X[sel], z[sel], r[sel]
            sums[g, :HYB] = (xg.T @ xg).ravel()
            sums[g, HYB:HYB + DIM * HYB] = (xg.T @ zg).ravel()
            sums[g, HYB + DIM * HYB:] = rg @ xg
        shared = np.concatenate([(z.T @ z).ravel(), r @ z])
        return uniq, sums, shared

    def absorb(self, idx, sums, shared=None):
        if sums is None:
            sums = np.zeros((0, HYB + DIM * HYB + DIM))
        before = self._explained(idx)
        self.A[idx] += sums[:, :HYB].reshape(-1, DIM, DIM)
        self.B[idx] += sums[:, HYB:HYB + DIM * HYB].reshape(-1, DIM, HYB)
        self.b[idx] += sums[:, HYB + DIM * HYB:]
        self.own = self.own + self._explained(idx) - before
        if shared is not None:
            self.zz = self.zz + shared[:HYB * HYB].reshape(HYB, HYB)
            self.rz = self.rz + shared[HYB * HYB:]

    def _explained(self, at) -> np.ndarray:
        """Sum of B^T A^-1 (B, b) over the articles ``at``."""
        bt_a_inv = self.B[at].transpose(0, 2, 1) @ np.linalg.inv(self.A[at])
        return np.column_stack([np.tensordot(bt_a_inv, self.B[at], axes=([0, 2], [0, 1])), np.einsum("kzi,ki->z", bt_a_inv, self.b[at])])

    def _scores(self, at, own: np.ndarray) -> HybridScores:
        """The model of the articles ``at``, with ``own`` summed over all articles."""
        a_inv = np.linalg.inv(self.A[at])
        bt_a_inv = self.B[at].transpose(0, 2, 1) @ a_inv          # B^T A^-1, (k, 36, 6)
        a0 = np.eye(HYB) + self.zz - own[:, :HYB]
        beta = np.linalg.solve(a0, self.rz - own[:, HYB])
        theta = np.einsum("kij,kj->ki", a_inv, self.b[at] - np.einsum("kjz,z->kj", self.B[at], beta))
        return HybridScores(a_inv, theta, bt_a_inv, beta, np.linalg.inv(a0), self.v[at], self.alpha)

    def freeze(self):
        return self._scores(slice(None), self._explained(slice(None)))

    @property
    def v(self) -> np.ndarray:
        return self.cat.features

    def score(self, rows, idx, X):
        used, which = np.unique(idx, return_inverse=True)
        return self._scores(used, self.own).score(rows, which, X)


# ---- Arrow batches: flat buffers, no per-row Python ----------------------------------

class Prepared:
    """Known candidates of a batch in flat form: row, 1-based position, id and catalogue index."""

    def __init__(self, n_rows, row, pos, values, idx):
        self.n_rows, self.row, self.pos, self.values, self.idx = n_rows, row, pos, values, idx


def list_buffers(arr) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(offsets from 0, flat values, value-present mask) of an Arrow list array; null lists are empty."""
    import pyarrow as pa
    import pyarrow.compute as pc

    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    arr = pc.if_else(pc.is_null(arr), pa.scalar([], type=arr.type), arr) if arr.null_count else arr
    offsets = arr.offsets.to_numpy().astype(np.int64)
    flat = arr.values.slice(offsets[0], offsets[-1] - offsets[0])
    offsets = offsets - offsets[0]
    present = ~np.asarray(flat.is_null().to_numpy(zero_copy_only=False), dtype=bool) if flat.null_count else np.ones(len(flat), dtype=bool)
    values = pc.fill_null(flat, 0).to_numpy(zero_copy_only=False) if flat.null_count else flat.to_numpy(zero_copy_only=False)
    return offsets, values, present


def features_from_arrow(arr, dim: int = DIM) -> np.ndarray:
    """(n, dim) matrix from an Arrow list column whose lists all hold ``dim`` values."""
    offsets, values, _ = list_buffers(arr)
    if len(offsets) > 1 and not np.all(np.diff(offsets) == dim):
        raise ValueError(f"feature lists must hold exactly {dim} values")
    return np.asarray(values, dtype=np.float64).reshape(len(offsets) - 1, dim)


def prepare(offsets: np.ndarray, values: np.ndarray, present: np.ndarray, catalogue: Catalogue) -> Prepared:
    n = len(offsets) - 1
    lens = np.diff(offsets)
    row = np.repeat(np.arange(n), lens)
    pos = np.arange(len(values)) - np.repeat(offsets[:-1], lens) + 1
    idx = catalogue.lookup(np.asarray(values, dtype=np.int64))
    keep = (idx >= 0) & present
    return Prepared(n, row[keep], pos[keep], np.asarray(values, dtype=np.int64)[keep], idx[keep])


def choose_prepared(p: Prepared, X: np.ndarray, model) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best known candidate per row: (has_pick, chosen, score)."""
    has = np.zeros(p.n_rows, dtype=bool)
    chosen = np.zeros(p.n_rows, dtype=np.int64)
    best = np.full(p.n_rows, np.nan)
    if len(p.values) == 0:
        return has, chosen, best
    s = np.asarray(model.score(p.row, p.idx, X), dtype=np.float64)
    r = np.where(np.isfinite(s), np.round(s, TIE_DECIMALS), s)
    r = np.where(np.isnan(r), -np.inf, r)
    # Entries are grouped by row in position order: the winner of a row is its
    # first entry equal to the row's maximum.
    starts = np.flatnonzero(np.r_[True, p.row[1:] != p.row[:-1]])
    seg = np.repeat(np.arange(len(starts)), np.diff(np.r_[starts, len(r)]))
    at_max = np.flatnonzero(r == np.maximum.reduceat(r, starts)[seg])
    _, first = np.unique(seg[at_max], return_index=True)
    win = at_max[first]
    has[p.row[win]] = True
    chosen[p.row[win]] = p.values[win]
    best[p.row[win]] = s[win]
    return has, chosen, best
