import numpy as np

from tripscope.models.boosted import VAL_COLUMNS, fit_top_k_logistic
from tripscope.operators.profile import principal_components, project, standardize


def newton_logistic(x, y, c):
    """Minimise sum log-loss + ||w||^2 / (2c) with an unpenalised intercept."""
    xb = np.hstack([np.ones((len(x), 1)), x])
    theta = np.zeros(xb.shape[1])
    pen = np.eye(xb.shape[1]) / c
    pen[0, 0] = 0.0
    for _ in range(100):
        p = 1 / (1 + np.exp(-xb @ theta))
        grad = xb.T @ (p - y) + pen @ theta
        hess = xb.T @ (xb * (p * (1 - p))[:, None]) + pen
        step = np.linalg.solve(hess, grad)
        theta -= step
        if np.abs(step).max() < 1e-13:
            break
    return theta


def test_top_k_logistic_matches_newton(spark):
    rng = np.random.default_rng(11)
    # Made-up top-5 scores and labels for the test.
    n = 120
    x = np.sort(rng.gamma(2.0, 3.0, size=(n, 5)), axis=1)[:, ::-1]
    y = (rng.random(n) < 1 / (1 + np.exp(-(x[:, 0] - 6) / 2))).astype(float)
    rows = [(i, *map(float, x[i]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, ["bookingID", *VAL_COLUMNS, "label"])
    lr = fit_top_k_logistic(df, c=0.1)
    want = newton_logistic(x, y, 0.1)
    got = np.concatenate([[lr.intercept], lr.coefficients.toArray()])
    assert np.allclose(got, want, atol=1e-5)


def test_pca_matches_numpy(spark):
    rng = np.random.default_rng(3)
    base = rng.normal(size=(80, 3))
    data = np.hstack([base, base @ rng.normal(size=(3, 2)), np.full((80, 1), 7.0)])
    cols = [f"c{i}" for i in range(data.shape[1])]
    rows = [(i, *map(float, r)) for i, r in enumerate(data)]
    df = spark.createDataFrame(rows, ["bookingID", *cols])
    z = standardize(df, cols)
    comps = principal_components(z, cols, 2)
    zn = np.array([[r[c] for c in cols] for r in z.orderBy("bookingID").collect()])
    assert np.allclose(zn.mean(axis=0), 0, atol=1e-12)
    assert np.allclose(zn[:, -1], 0)
    w, v = np.linalg.eigh(np.cov(zn, rowvar=False))
    top = v[:, np.argsort(w)[::-1][:2]].T
    for got, want in zip(comps, top):
        want = want if want[np.argmax(np.abs(want))] > 0 else -want
        assert np.allclose(got, want, atol=1e-9)
    pcs = np.array([[r["pc1"], r["pc2"]] for r in project(z, cols, comps).orderBy("bookingID").collect()])
    assert abs(np.corrcoef(pcs.T)[0, 1]) < 1e-9 and pcs[:, 0].var() >= pcs[:, 1].var()


def test_scores_repeat_under_other_settings(spark, sf001):
    from tripscope.plans import models

    found = []
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        for partitions in ("3", "8"):
            spark.conf.set("spark.sql.shuffle.partitions", partitions)
            found.append({r.bookingID: r.prediction for r in models.score_trips(spark, sf001).collect()})
        unlabelled = {r.bookingID: r.prediction for r in models.score_unlabelled_trips(spark, sf001).collect()}
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert found[0] == found[1] and all(0 <= p <= 1 for p in found[0].values())
    assert unlabelled and all(found[0][k] == p for k, p in unlabelled.items())
