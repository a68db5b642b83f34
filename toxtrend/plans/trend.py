"""Trend tests over the study years: Cochran-Armitage and logistic regression.

Both tests need only yearly counts per tested group, so the clean table is
first reduced on the cluster: one aggregate collapses each (group, person,
year) — combined map-side, since a person's rows sit together — and a second
sums persons into years.  Each group's few yearly points (one per distinct
year) are then collected into an array and the statistics are computed with
array expressions in the JVM: the Cochran-Armitage statistic in closed form,
and the logistic fit by Newton steps inside ``aggregate``.  Any number of
labels and groups is handled by the same plan, and a degenerate group gives
NULL statistics instead of an error.

For ``Nonalcohol`` the two tests differ on purpose, as in the study: the
Cochran-Armitage test counts people (a person is positive if any non-alcohol
row is true, unknown if none is true and one is NULL), while the logistic
test pools every non-alcohol row as a trial.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from toxtrend.functions.recode import lit_sql
from toxtrend.functions.stats import two_sided_p_sql
from toxtrend.operators.aggregates import FLAG
from toxtrend.study import STUDY, StudyConfig

# Newton iterations of the logistic fit, and the relative step that counts as converged.
NEWTON_STEPS = 30
CONVERGED_STEP = 1e-7


def _known(clean: DataFrame, by: Sequence[str]) -> DataFrame:
    for b in by:
        clean = clean.filter(F.col(b).isNotNull())
    return clean


def _singles(cfg: StudyConfig) -> list[str]:
    return [lab for lab in cfg.trend_labels if lab != cfg.pooled_label]


def yearly_counts_wide(clean: DataFrame, cfg: StudyConfig = STUDY, by: Sequence[str] = ()) -> DataFrame:
    """Per (group, year): row counts per drug label, persons for the pooled label.

    Columns ``r_<i>``, ``x_<i>``, ``n_<i>`` hold rows, true rows and non-NULL
    rows of single label ``i``; ``pr``/``px``/``pn`` count persons with
    non-alcohol rows, positive persons and persons with a known result;
    ``nr``/``lx``/``ln`` are the pooled row counts for the logistic fit.
    """
    clean = _known(clean, by)
    alc = lit_sql(cfg.alcohol_label)
    per_person = []
    for i, lab in enumerate(_singles(cfg)):
        is_lab = f"drug_type = {lit_sql(lab)}"
        per_person += [f"count_if({is_lab}) AS r_{i}",
                       f"count_if({is_lab} AND {FLAG}) AS x_{i}",
                       f"count(CASE WHEN {is_lab} THEN {FLAG} END) AS n_{i}"]
    non_alc = f"drug_type != {alc}"
    per_person += [
        f"count_if({non_alc}) AS na_rows",
        f"count_if({non_alc} AND {FLAG}) AS lx",
        f"count(CASE WHEN {non_alc} THEN {FLAG} END) AS ln",
    ]
    persons = clean.groupBy(*by, "unique_id", "year").agg(*[F.expr(e) for e in per_person])
    pooled_pos = "CASE WHEN lx > 0 THEN TRUE WHEN ln < na_rows THEN NULL ELSE FALSE END"
    sums = [f"sum(r_{i}) AS r_{i}" for i in range(len(_singles(cfg)))]
    sums += [f"sum(x_{i}) AS x_{i}" for i in range(len(_singles(cfg)))]
    sums += [f"sum(n_{i}) AS n_{i}" for i in range(len(_singles(cfg)))]
    sums += ["count_if(na_rows > 0) AS pr",
             f"count_if(na_rows > 0 AND {pooled_pos}) AS px",
             f"count(CASE WHEN na_rows > 0 THEN {pooled_pos} END) AS pn",
             "sum(na_rows) AS nr", "sum(lx) AS lx", "sum(ln) AS ln"]
    return persons.groupBy(*by, "year").agg(*[F.expr(e) for e in sums])


def _long(wide: DataFrame, cfg: StudyConfig, by: Sequence[str], pooled: tuple[str, str, str]) -> DataFrame:
    items = [f"named_struct('drug', {lit_sql(lab)}, 'r', r_{i}, 'x', x_{i}, 'n', n_{i})"
             for i, lab in enumerate(_singles(cfg))]
    if cfg.pooled_label in cfg.trend_labels:
        r, x, n = pooled
        items.append(f"named_struct('drug', {lit_sql(cfg.pooled_label)}, 'r', {r}, 'x', {x}, 'n', {n})")
    rows = wide.selectExpr(*by, "year", f"inline(array({', '.join(items)}))").filter("r > 0")
    return rows.selectExpr("drug", *by, "year", "x", "n")


def ca_yearly_counts(clean: DataFrame, cfg: StudyConfig = STUDY, by: Sequence[str] = ()) -> DataFrame:
    """Yearly ``(drug, [group], year, x, n)`` for the Cochran-Armitage test of each label.

    Single drug labels count rows; the pooled label counts people.  Only years
    in which the label has rows appear.
    """
    return _long(yearly_counts_wide(clean, cfg, by), cfg, by, ("pr", "px", "pn"))


def logistic_yearly_counts(clean: DataFrame, cfg: StudyConfig = STUDY,
                           by: Sequence[str] = ()) -> DataFrame:
    """Yearly counts for the logistic test; the pooled label sums every non-alcohol row."""
    return _long(yearly_counts_wide(clean, cfg, by), cfg, by, ("nr", "lx", "ln"))


def yearly_trend_counts(clean: DataFrame, cfg: StudyConfig = STUDY, by: Sequence[str] = ()) -> DataFrame:
    """The Cochran-Armitage input with year scores: rank of the year within its label and group."""
    counts = ca_yearly_counts(clean, cfg, by)
    w = Window.partitionBy("drug", *by).orderBy("year")
    return counts.select("drug", *by, "year", F.col("x").alias("positive"),
                         F.col("n").alias("trials"), F.row_number().over(w).cast("int").alias("score"))


def _points(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per group with its yearly points sorted by year and scored 1..k."""
    pts = ("transform(array_sort(collect_list(named_struct('year', CAST(year AS DOUBLE), "
           "'x', CAST(x AS DOUBLE), 'n', CAST(n AS DOUBLE)))), (p, i) -> named_struct("
           "'year', p.year, 'x', p.x, 'n', p.n, 's', CAST(i + 1 AS DOUBLE)))")
    return counts.groupBy(*keys).agg(F.expr(pts).alias("pts"))


def _sum(body: str) -> str:
    return f"aggregate(pts, 0.0D, (acc, p) -> acc + {body})"


def cochran_armitage(counts: DataFrame, keys: Sequence[str] = ("drug",)) -> DataFrame:
    """Cochran-Armitage trend statistics per group from yearly ``x`` and ``n``.

    Scores are the ranks 1..k of the group's years (gaps ignored; a year with
    no usable result still takes a rank).  With ``p = X / N`` and the score
    mean ``s̄ = Σ n s / N``: ``Z = |Σ (x - p n)(s - s̄)| / sqrt(p (1-p) Σ n (s - s̄)²)``,
    which equals the textbook form and is free of cancellation.  Z has no
    sign; both Z and the p-value are NULL when ``N`` is 0 or the variance is 0.
    """
    keys = list(keys)
    base = _points(counts, keys).selectExpr(
        *keys, "pts", "CAST(size(pts) AS INT) AS k_years",
        f"{_sum('p.x')} AS X", f"{_sum('p.n')} AS N",
        f"try_divide({_sum('p.n * p.s')}, {_sum('p.n')}) AS sbar")
    parts = base.selectExpr(
        *keys, "k_years", "X", "N",
        f"{_sum('(p.x - try_divide(X, N) * p.n) * (p.s - sbar)')} AS t_stat",
        f"try_divide(X, N) * (1.0D - try_divide(X, N)) * "
        f"{_sum('p.n * (p.s - sbar) * (p.s - sbar)')} AS den2")
    z = parts.selectExpr(
        *keys, "k_years", "CAST(X AS BIGINT) AS positive", "CAST(N AS BIGINT) AS trials",
        "CASE WHEN N > 0 AND den2 > 0 THEN abs(t_stat) / sqrt(den2) END AS z")
    return z.selectExpr(*keys, "k_years", "positive", "trials", "z * z AS chi_square", "z",
                        f"{two_sided_p_sql('z')} AS p_value")


def _information_sql(a: str, b: str, finish: str) -> str:
    """Score and Fisher information sums at (a, b) over ``pts``, passed to ``finish``."""
    scored = (f"transform(pts, p -> named_struct('t', p.year - c, 'x', p.x, 'n', p.n, "
              f"'mu', 1.0D / (1.0D + exp(-({a} + {b} * (p.year - c))))))")
    zero = "named_struct('g0', 0.0D, 'g1', 0.0D, 'h0', 0.0D, 'h1', 0.0D, 'h2', 0.0D)"
    merge = ("(acc, q) -> named_struct("
             "'g0', acc.g0 + (q.x - q.n * q.mu), 'g1', acc.g1 + (q.x - q.n * q.mu) * q.t, "
             "'h0', acc.h0 + q.n * q.mu * (1.0D - q.mu), "
             "'h1', acc.h1 + q.n * q.mu * (1.0D - q.mu) * q.t, "
             "'h2', acc.h2 + q.n * q.mu * (1.0D - q.mu) * q.t * q.t)")
    return f"aggregate({scored}, {zero}, {merge}, s -> {finish})"


def logistic_trend(counts: DataFrame, keys: Sequence[str] = ("drug",),
                   steps: int = NEWTON_STEPS) -> DataFrame:
    """Maximum-likelihood fit of ``P(true) = 1 / (1 + exp(-a - b year))`` per group.

    Fitting on yearly counts gives the same estimate and standard error as a
    fit on the individual rows.  The year is centred on its weighted mean for
    the Newton steps, which leaves the slope unchanged; the intercept is
    reported on the actual year scale.  ``z = b / se(b)`` from the inverse
    Fisher information; NULL when no finite estimate exists (a single year, a
    constant outcome, separation) or the steps did not converge.
    """
    keys = list(keys)
    pre = _points(counts, keys).selectExpr(
        *keys, "pts", f"{_sum('p.n')} AS N", f"{_sum('p.x')} AS X",
        "size(filter(pts, p -> p.n > 0)) AS k",
        f"try_divide({_sum('p.n * p.year')}, {_sum('p.n')}) AS c")
    det = "(s.h0 * s.h2 - s.h1 * s.h1)"
    da = f"try_divide(s.h2 * s.g0 - s.h1 * s.g1, {det})"
    db = f"try_divide(s.h0 * s.g1 - s.h1 * s.g0, {det})"
    update = f"named_struct('a', st.a + {da}, 'b', st.b + {db}, 'da', {da}, 'db', {db})"
    fit = (f"aggregate(sequence(1, {steps}), "
           f"named_struct('a', 0.0D, 'b', 0.0D, 'da', 0.0D, 'db', 0.0D), "
           f"(st, it) -> {_information_sql('st.a', 'st.b', update)})")
    fitted = pre.selectExpr(*keys, "pts", "N", "X", "k", "c", f"{fit} AS fit")
    se = _information_sql("fit.a", "fit.b", f"sqrt(try_divide(s.h0, {det}))")
    tol = repr(CONVERGED_STEP)
    ok = (f"k >= 2 AND X > 0 AND X < N "
          f"AND abs(fit.db) <= {tol} * greatest(1.0D, abs(fit.b)) "
          f"AND abs(fit.da) <= {tol} * greatest(1.0D, abs(fit.a))")
    est = fitted.selectExpr(
        *keys, "CAST(N AS BIGINT) AS trials", "CAST(X AS BIGINT) AS positives",
        f"CASE WHEN {ok} THEN fit.a - fit.b * c END AS intercept",
        f"CASE WHEN {ok} THEN fit.b END AS slope",
        f"CASE WHEN {ok} THEN {se} END AS se_slope")
    with_z = est.selectExpr(*keys, "trials", "positives", "intercept", "slope", "se_slope",
                            "try_divide(slope, se_slope) AS z")
    return with_z.selectExpr("*", f"{two_sided_p_sql('z')} AS p_value")


def _label_order_sql(cfg: StudyConfig) -> str:
    return f"array_position(array({', '.join(lit_sql(v) for v in cfg.trend_labels)}), drug)"


def in_label_order(stats: DataFrame, keys: Sequence[str], cfg: StudyConfig = STUDY) -> DataFrame:
    """Sort a small result by label position in the report, then by the other keys.

    The result has one row per label and group, so it is gathered into one
    partition and sorted there, without a range-partitioning job.
    """
    return stats.coalesce(1).sortWithinPartitions(F.expr(_label_order_sql(cfg)), *keys[1:])


def rounded_table(stats: DataFrame, keys: Sequence[str], cfg: StudyConfig = STUDY) -> DataFrame:
    """``z`` to one place and ``p_value`` to three, half to even, in label order."""
    out = stats.selectExpr(*keys, "bround(z, 1) AS z", "bround(p_value, 3) AS p_value")
    return in_label_order(out, keys, cfg)


def trend_ca_table(clean: DataFrame, cfg: StudyConfig = STUDY, by: Sequence[str] = ()) -> DataFrame:
    keys = ["drug", *by]
    return rounded_table(cochran_armitage(ca_yearly_counts(clean, cfg, by), keys), keys, cfg)


def trend_logistic_table(clean: DataFrame, cfg: StudyConfig = STUDY,
                         by: Sequence[str] = ()) -> DataFrame:
    keys = ["drug", *by]
    return rounded_table(logistic_trend(logistic_yearly_counts(clean, cfg, by), keys), keys, cfg)


def trend_ca_unrounded(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    return in_label_order(cochran_armitage(ca_yearly_counts(clean, cfg), ["drug"]), ["drug"], cfg)


def trend_logistic_fit_details(clean: DataFrame, cfg: StudyConfig = STUDY) -> DataFrame:
    return in_label_order(logistic_trend(logistic_yearly_counts(clean, cfg), ["drug"]), ["drug"], cfg)


# Reference SQL (DuckDB) over the clean long table -----------------------------------

def _erfc_duck(u: str) -> str:
    """erfc of a non-negative column ``u``: power series below 2.5, continued fraction above."""
    series = (f"1.0 - 2.0 / sqrt(pi()) * list_sum(list_transform(range(0, 61), lambda k: "
              f"power(-1.0, k) * power({u}, 2 * k + 1) / (exp(lgamma(k + 1.0)) * (2 * k + 1))))")
    fraction = (f"exp(-{u} * {u}) / sqrt(pi()) / list_reduce(range(80, 0, -1), "
                f"lambda acc, k: {u} + (k / 2.0) / acc, CAST({u} AS DOUBLE))")
    return f"CASE WHEN {u} IS NULL THEN NULL WHEN {u} < 2.5 THEN {series} ELSE {fraction} END"


def _with_p(inner: str, cols: str) -> str:
    return (f"SELECT {cols}, {_erfc_duck('u')} AS p_value FROM "
            f"(SELECT *, abs(z) / sqrt(2.0) AS u FROM ({inner}) i) w")


def _clean_cte() -> str:
    from toxtrend.plans.clean import CLEAN_LONG_TABLE_SQL
    return f"clean AS ({CLEAN_LONG_TABLE_SQL})"


_SINGLE_LABELS = "('Alcohol', 'Narcotic', 'Depressant', 'Stimulant', 'Cannabinoid', 'Other')"


def _ca_counts_ctes(by: str | None) -> str:
    b = f"{by}, " if by else ""
    known = f" AND {by} IS NOT NULL" if by else ""
    return f"""{_clean_cte()},
counts AS (
  SELECT drug_type AS drug, {b}year, count(*) FILTER (WHERE positive_for_drug) AS x,
         count(positive_for_drug) AS n
  FROM clean WHERE drug_type IN {_SINGLE_LABELS}{known} GROUP BY drug_type, {b}year
  UNION ALL
  SELECT 'Nonalcohol', {b}year, count(*) FILTER (WHERE pos), count(pos)
  FROM (SELECT {b}unique_id, year, CASE WHEN bool_or(positive_for_drug) THEN TRUE
                 WHEN count(positive_for_drug) < count(*) THEN NULL ELSE FALSE END AS pos
        FROM clean WHERE drug_type <> 'Alcohol'{known} GROUP BY {b}unique_id, year) p
  GROUP BY {b}year)"""


def _ca_sql(by: str | None) -> str:
    g = f", {by}" if by else ""
    tg = f", t.{by}" if by else ""
    on = f" AND s.{by} = t.{by}" if by else ""
    inner = f"""
WITH {_ca_counts_ctes(by)},
scored AS (SELECT *, row_number() OVER (PARTITION BY drug{g} ORDER BY year) AS s FROM counts),
tot AS (SELECT drug{g}, count(*) AS k, CAST(sum(x) AS DOUBLE) AS X, CAST(sum(n) AS DOUBLE) AS N,
               CAST(sum(n * s) AS DOUBLE) / NULLIF(sum(n), 0) AS sbar FROM scored GROUP BY drug{g}),
parts AS (SELECT t.drug{tg}, t.k, t.X, t.N,
                 sum((s.x - t.X / NULLIF(t.N, 0) * s.n) * (s.s - t.sbar)) AS tstat,
                 (t.X / NULLIF(t.N, 0)) * (1.0 - t.X / NULLIF(t.N, 0))
                   * sum(s.n * (s.s - t.sbar) * (s.s - t.sbar)) AS den2
          FROM scored s JOIN tot t ON s.drug = t.drug{on} GROUP BY t.drug{tg}, t.k, t.X, t.N)
SELECT drug{g}, CAST(k AS INT) AS k_years, CAST(X AS BIGINT) AS positive, CAST(N AS BIGINT) AS trials,
       CASE WHEN N > 0 AND den2 > 0 THEN abs(tstat) / sqrt(den2) END AS z
FROM parts"""
    return _with_p(inner, f"drug{g}, k_years, positive, trials, z * z AS chi_square, z")


def _logistic_sql(by: str | None, steps: int = NEWTON_STEPS) -> str:
    g = f", {by}" if by else ""
    b = f"{by}, " if by else ""
    known = f"WHERE {by} IS NOT NULL" if by else ""
    ig = f", it.{by}" if by else ""
    on_p = f" AND p.{by} = it.{by}" if by else ""
    on_f = f" AND f.{by} = p.{by}" if by else ""
    sums = ("sum(p.x - p.n * m.mu) AS g0, sum((p.x - p.n * m.mu) * p.t) AS g1, "
            "sum(p.n * m.mu * (1.0 - m.mu)) AS h0, sum(p.n * m.mu * (1.0 - m.mu) * p.t) AS h1, "
            "sum(p.n * m.mu * (1.0 - m.mu) * p.t * p.t) AS h2")
    tol = repr(CONVERGED_STEP)
    inner = f"""
WITH RECURSIVE {_clean_cte()},
per_drug AS (SELECT drug_type AS drug, {b}year, count(*) FILTER (WHERE positive_for_drug) AS x,
                    count(positive_for_drug) AS n FROM clean {known} GROUP BY drug_type, {b}year),
lcounts AS (SELECT drug, {b}year, x, n FROM per_drug WHERE drug IN {_SINGLE_LABELS}
            UNION ALL SELECT 'Nonalcohol', {b}year, sum(x), sum(n) FROM per_drug
            WHERE drug <> 'Alcohol' GROUP BY {b}year),
grp AS (SELECT drug{g}, CAST(sum(n) AS DOUBLE) AS N, CAST(sum(x) AS DOUBLE) AS X,
               count(*) FILTER (WHERE n > 0) AS k,
               CAST(sum(n * year) AS DOUBLE) / NULLIF(sum(n), 0) AS c FROM lcounts GROUP BY drug{g}),
pts AS (SELECT l.drug{', l.' + by if by else ''}, CAST(l.x AS DOUBLE) AS x, CAST(l.n AS DOUBLE) AS n,
               CAST(l.year AS DOUBLE) - g.c AS t
        FROM lcounts l JOIN grp g ON g.drug = l.drug{' AND g.' + by + ' = l.' + by if by else ''}),
it(drug{g}, step, a, b, da, db) AS (
  SELECT drug{g}, 0, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE, 0.0::DOUBLE FROM grp
  UNION ALL
  SELECT drug{g}, step + 1, a + da2, b + db2, da2, db2 FROM (
    SELECT drug{g}, step, a, b,
           (h2 * g0 - h1 * g1) / NULLIF(h0 * h2 - h1 * h1, 0) AS da2,
           (h0 * g1 - h1 * g0) / NULLIF(h0 * h2 - h1 * h1, 0) AS db2
    FROM (SELECT it.drug{ig}, it.step, it.a, it.b, {sums}
          FROM it JOIN pts p ON p.drug = it.drug{on_p},
          LATERAL (SELECT 1.0 / (1.0 + exp(-(it.a + it.b * p.t))) AS mu) m
          WHERE it.step < {steps}
          GROUP BY it.drug{ig}, it.step, it.a, it.b) s) u),
fit AS (SELECT * FROM it WHERE step = {steps}),
info AS (SELECT f.drug{', f.' + by if by else ''}, {sums.replace('m.mu', 'mm.mu')}
         FROM fit f JOIN pts p ON p.drug = f.drug{on_f},
         LATERAL (SELECT 1.0 / (1.0 + exp(-(f.a + f.b * p.t))) AS mu) mm
         GROUP BY f.drug{', f.' + by if by else ''}),
est AS (SELECT g.drug{', g.' + by if by else ''}, CAST(g.N AS BIGINT) AS trials, CAST(g.X AS BIGINT) AS positives,
          (g.k >= 2 AND g.X > 0 AND g.X < g.N AND abs(f.db) <= {tol} * greatest(1.0, abs(f.b))
           AND abs(f.da) <= {tol} * greatest(1.0, abs(f.a))) AS ok,
          f.a - f.b * g.c AS a0, f.b AS b0, sqrt(i.h0 / NULLIF(i.h0 * i.h2 - i.h1 * i.h1, 0)) AS se0
        FROM grp g JOIN fit f ON f.drug = g.drug{' AND f.' + by + ' = g.' + by if by else ''}
        JOIN info i ON i.drug = g.drug{' AND i.' + by + ' = g.' + by if by else ''})
SELECT drug{g}, trials, positives,
       CASE WHEN ok THEN a0 END AS intercept, CASE WHEN ok THEN b0 END AS slope,
       CASE WHEN ok THEN se0 END AS se_slope,
       CASE WHEN ok THEN b0 END / NULLIF(CASE WHEN ok THEN se0 END, 0) AS z
FROM est"""
    return _with_p(inner, f"drug{g}, trials, positives, intercept, slope, se_slope, z")


def _rounded(sql: str, by: str | None) -> str:
    g = f", {by}" if by else ""
    return f"SELECT drug{g}, round_even(z, 1) AS z, round_even(p_value, 3) AS p_value FROM ({sql}) r"


YEARLY_TREND_COUNTS_SQL = f"""
WITH {_ca_counts_ctes(None)}
SELECT drug, year, x AS positive, n AS trials,
       CAST(row_number() OVER (PARTITION BY drug ORDER BY year) AS INT) AS score FROM counts
"""
TREND_CA_UNROUNDED_SQL = _ca_sql(None)
TREND_CA_TABLE_SQL = _rounded(_ca_sql(None), None)
TREND_CA_BY_DRUG_SEX_SQL = _rounded(_ca_sql("sex"), "sex")
TREND_CA_BY_DRUG_AGECAT_SQL = _rounded(_ca_sql("agecat"), "agecat")
TREND_LOGISTIC_FIT_DETAILS_SQL = _logistic_sql(None)
TREND_LOGISTIC_TABLE_SQL = _rounded(_logistic_sql(None), None)
TREND_LOGISTIC_BY_DRUG_SEX_SQL = _rounded(_logistic_sql("sex"), "sex")
TREND_LOGISTIC_BY_DRUG_AGECAT_SQL = _rounded(_logistic_sql("agecat"), "agecat")
