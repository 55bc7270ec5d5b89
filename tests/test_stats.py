"""Tail probabilities and the experiment tests against direct computation."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from storelens.functions.stats import chi_square_1df_p, normal_two_sided_p, student_t_two_sided_p
from storelens.plans import experiments as exp
from storelens.sources.tables import load_tables
from tests.builders import order, table


@pytest.mark.parametrize("t,df,p", [(2.0, 10, 0.07338803), (1.0, 1, 0.5), (2.228, 10, 0.05), (0.0, 5, 1.0)])
def test_student_t(t, df, p):
    assert student_t_two_sided_p(t, df) == pytest.approx(p, abs=2e-4)


def _t_density(x, df):
    c = math.exp(math.lgamma((df + 1) / 2) - math.lgamma(df / 2)) / math.sqrt(df * math.pi)
    return c * (1 + x * x / df) ** (-(df + 1) / 2)


@pytest.mark.parametrize("t,df", [(3.0, 2.5), (1.3, 7.25), (0.4, 30.5)])
def test_student_t_fractional_degrees_against_integration(t, df):
    # 1 - P(|T| < t) by Simpson's rule on [0, t].
    n = 20000
    h = t / n
    s = _t_density(0, df) + _t_density(t, df)
    s += sum((4 if i % 2 else 2) * _t_density(i * h, df) for i in range(1, n))
    inside = 2 * s * h / 3
    assert student_t_two_sided_p(t, df) == pytest.approx(1 - inside, abs=1e-7)


def test_normal_and_chi_square():
    assert normal_two_sided_p(1.959964) == pytest.approx(0.05, abs=1e-6)
    assert chi_square_1df_p(3.841459) == pytest.approx(0.05, abs=1e-6)
    assert chi_square_1df_p(0) == 1.0


def _kept(spark, data_dir, variants=("A", "B")):
    return exp.experiment_rows(load_tables(spark, data_dir).orders, variants=variants)


def test_welch_test_matches_direct_formula(spark, sf001_dir):
    r = exp.ab_aov_significance(load_tables(spark, sf001_dir).orders).first()
    rows = _kept(spark, sf001_dir).filter(F.col("net_amount").isNotNull()).select(
        "ab_variant", F.col("net_amount").cast("double").alias("x")).toPandas()
    a, b = rows[rows.ab_variant == "A"].x, rows[rows.ab_variant == "B"].x
    se2 = a.var() / len(a) + b.var() / len(b)
    t = (b.mean() - a.mean()) / math.sqrt(se2)
    dof = se2 ** 2 / ((a.var() / len(a)) ** 2 / (len(a) - 1) + (b.var() / len(b)) ** 2 / (len(b) - 1))
    assert (r.n_control, r.n_treatment) == (len(a), len(b))
    assert r.t_statistic == pytest.approx(t, rel=1e-9)
    assert r.degrees_of_freedom == pytest.approx(dof, rel=1e-9)
    assert r.p_value == pytest.approx(student_t_two_sided_p(t, dof), rel=1e-9)


def test_return_rate_and_sample_ratio_tests(spark, sf001_dir):
    orders = load_tables(spark, sf001_dir).orders
    z = exp.ab_return_rate_test(orders).first()
    kept = _kept(spark, sf001_dir).select("ab_variant", "order_id", "customer_id", "is_returned").toPandas()
    oc = kept[kept.ab_variant == "A"].order_id.nunique()
    ot = kept[kept.ab_variant == "B"].order_id.nunique()
    rc = kept[(kept.ab_variant == "A") & (kept.is_returned == 1)].order_id.nunique()
    rt = kept[(kept.ab_variant == "B") & (kept.is_returned == 1)].order_id.nunique()
    p = (rc + rt) / (oc + ot)
    zz = (rt / ot - rc / oc) / math.sqrt(p * (1 - p) * (1 / oc + 1 / ot))
    assert (z.orders_control, z.returned_control, z.orders_treatment, z.returned_treatment) == (oc, rc, ot, rt)
    assert z.z_statistic == pytest.approx(zz, rel=1e-9)
    assert z.p_value == pytest.approx(normal_two_sided_p(zz), rel=1e-9)
    s = exp.ab_sample_ratio_check(orders).first()
    nc = kept[kept.ab_variant == "A"].customer_id.dropna().nunique()
    nt = kept[kept.ab_variant == "B"].customer_id.dropna().nunique()
    e = (nc + nt) / 2
    chi = (nc - e) ** 2 / e + (nt - e) ** 2 / e
    assert (s.n_control, s.n_treatment) == (nc, nt)
    assert s.chi_square == pytest.approx(chi, rel=1e-9)
    assert s.p_value == pytest.approx(chi_square_1df_p(chi), rel=1e-9)


def test_bootstrap_interval_brackets_the_observed_difference(spark, sf001_dir):
    r = exp.ab_bootstrap_aov_interval(load_tables(spark, sf001_dir).orders, replicates=100).first()
    assert r.replicates == 100
    assert r.ci_low < r.observed_difference < r.ci_high
    again = exp.ab_bootstrap_aov_interval(load_tables(spark, sf001_dir).orders, replicates=100).first()
    assert (again.ci_low, again.ci_high) == (r.ci_low, r.ci_high)


def test_shuffle_partitions_follow_the_shuffle_size():
    from storelens.session import TARGET_PARTITION_BYTES, shuffle_partitions_for

    assert shuffle_partitions_for(0) == 200
    assert shuffle_partitions_for(1000 * TARGET_PARTITION_BYTES) == 1000
    assert shuffle_partitions_for(1000 * TARGET_PARTITION_BYTES + 1) == 1001


def test_bootstrap_resamples_equal_rows_independently(spark):
    # 400 equal orders of 10 and 400 of 30 in A: the mean of A varies by 10 / sqrt(800).
    rows = [order(i, net_amount=10 + 20 * (i % 2), ab_variant="A", order_date="2024-07-01") for i in range(800)]
    rows += [order(1000 + i, net_amount=20, ab_variant="B", order_date="2024-07-01") for i in range(50)]
    r = exp.ab_bootstrap_aov_interval(table(spark, "store_orders", rows), replicates=2000).first()
    assert abs(r.bootstrap_std_error - 10 / 800 ** 0.5) < 0.03
