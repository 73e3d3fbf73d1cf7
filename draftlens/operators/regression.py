"""Ordinary least squares with numeric terms and factor indicators, fitted from Spark aggregates.

The model is described by an ordered list of terms: the intercept, numeric columns, and factors
(one indicator per level other than the baseline, levels in code-point order among those present).
The last term is a factor whose levels may grow with the data, called the group; the terms before it
make the small design, whose other factors have few levels.

Group indicators never overlap, so they are eliminated with per-group sums: one table with a row per
group holds the number of rows and the sums of the small design's columns and of the response. The
driver only sees cross-products of the small design, whatever the number of rows or groups. Group
effects, leverages and coefficients are computed from that table on Spark.

Columns that are linear combinations of earlier ones are reported as aliased (null), as a QR with
columns in term order would. A second pass computes residual and total sums of squares.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Callable
from dataclasses import dataclass, field

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from draftlens.functions.normal import f_upper_p, t_quantile, t_two_sided_p
from draftlens.storage import ensure_checkpoint_dir

# Send this package's code to the Python workers with each task, so executors need no install.
cloudpickle.register_pickle_by_value(sys.modules["draftlens"])

ALIAS_TOLERANCE = 1e-10
INTERCEPT = "intercept"
COEFFICIENT_SCHEMA = (
    "term string, estimate double, std_error double, t_value double, p_value double, "
    "conf_low double, conf_high double"
)


@dataclass(frozen=True)
class Term:
    kind: str  # "intercept", "numeric" or "factor"
    column: str | None = None
    baseline: str | None = None

    @staticmethod
    def intercept() -> "Term":
        return Term("intercept")

    @staticmethod
    def numeric(column: str) -> "Term":
        return Term("numeric", column)

    @staticmethod
    def factor(column: str, baseline: str) -> "Term":
        return Term("factor", column, baseline)


def complete_rows(df: DataFrame, response: str, terms: list[Term]) -> DataFrame:
    cols = [response] + [t.column for t in terms if t.column]
    cond = None
    for c in cols:
        term = F.col(c).isNotNull()
        cond = term if cond is None else cond & term
    return df.where(cond)


def require_baselines(df: DataFrame, terms: list[Term]) -> None:
    """Raise an error if the baseline level of a factor is absent."""
    for t in terms:
        if t.kind == "factor" and df.where(F.col(t.column) == F.lit(t.baseline)).isEmpty():
            raise ValueError(f"baseline {t.baseline!r} of {t.column} is absent")


def factor_levels(df: DataFrame, terms: list[Term]) -> dict[str, list[str]]:
    """Non-baseline levels of each factor, in code-point order; the baseline must be present."""
    factors = [t for t in terms if t.kind == "factor"]
    if not factors:
        return {}
    rows = df.select(
        *[F.sort_array(F.collect_set(F.col(t.column))).alias(t.column) for t in factors]
    ).first()
    out = {}
    for t in factors:
        present = sorted(rows[t.column] or [], key=lambda s: s.encode("utf-8"))
        if t.baseline not in present:
            raise ValueError(f"baseline {t.baseline!r} of {t.column} is absent")
        out[t.column] = [lv for lv in present if lv != t.baseline]
    return out


@dataclass
class Design:
    terms: list[Term]
    levels: dict[str, list[str]]
    names: list[str] = field(default_factory=list)
    numeric: list[str] = field(default_factory=list)
    index: dict[tuple[str, str | None], int] = field(default_factory=dict)

    def __post_init__(self) -> None:
        for t in self.terms:
            if t.kind == "intercept":
                self.index[(INTERCEPT, None)] = len(self.names)
                self.names.append(INTERCEPT)
            elif t.kind == "numeric":
                self.index[(t.column, None)] = len(self.names)
                self.names.append(t.column)
                self.numeric.append(t.column)
            else:
                for lv in self.levels[t.column]:
                    self.index[(t.column, lv)] = len(self.names)
                    self.names.append(f"{t.column}{lv}")

    @property
    def factors(self) -> list[str]:
        return [t.column for t in self.terms if t.kind == "factor"]

    @property
    def has_intercept(self) -> bool:
        return (INTERCEPT, None) in self.index

    @property
    def p(self) -> int:
        return len(self.names)


def _cross_products(df: DataFrame, response: str, design: Design) -> tuple[np.ndarray, np.ndarray, float, float, int]:
    nums = design.numeric
    y = F.col(response)
    aggs = [F.count(F.lit(1)).alias("__n"), F.sum(y).alias("__sy"), F.sum(y * y).alias("__syy")]
    for i, a in enumerate(nums):
        aggs.append(F.sum(F.col(a)).alias(f"__s{i}"))
        aggs.append(F.sum(F.col(a) * y).alias(f"__sy{i}"))
        for j in range(i, len(nums)):
            aggs.append(F.sum(F.col(a) * F.col(nums[j])).alias(f"__s{i}_{j}"))
    grouped = df.groupBy(*design.factors).agg(*aggs).collect()
    p = design.p
    xtx = np.zeros((p, p))
    xty = np.zeros(p)
    n_total, sy_total, syy_total = 0, 0.0, 0.0
    for row in grouped:
        n = row["__n"]
        n_total += n
        sy_total += row["__sy"]
        syy_total += row["__syy"]
        # Entries of this level combination: indicator columns (value 1) and numeric columns.
        ind = [design.index.get((f, row[f])) for f in design.factors]
        ind = [k for k in ind if k is not None]
        sums = {}
        if design.has_intercept:
            sums[design.index[(INTERCEPT, None)]] = (float(n), float(row["__sy"]))
        for k in ind:
            sums[k] = (float(n), float(row["__sy"]))
        for i, a in enumerate(nums):
            sums[design.index[(a, None)]] = (float(row[f"__s{i}"]), float(row[f"__sy{i}"]))
        constant_cols = ind + ([design.index[(INTERCEPT, None)]] if design.has_intercept else [])
        for k, (_, sxy) in sums.items():
            xty[k] += sxy
        for a in constant_cols:
            for b in constant_cols:
                xtx[a, b] += n
            for i, num in enumerate(nums):
                k = design.index[(num, None)]
                xtx[a, k] += row[f"__s{i}"]
                xtx[k, a] += row[f"__s{i}"]
        for i, a in enumerate(nums):
            for j in range(i, len(nums)):
                ki, kj = design.index[(a, None)], design.index[(nums[j], None)]
                v = row[f"__s{i}_{j}"]
                xtx[ki, kj] += v
                if ki != kj:
                    xtx[kj, ki] += v
    return xtx, xty, sy_total, syy_total, n_total


def sweep(xtx: np.ndarray, norms: np.ndarray, tol: float = ALIAS_TOLERANCE) -> tuple[list[int], np.ndarray, np.ndarray]:
    """Sweep the columns of a cross-product matrix in order, skipping each column whose residual on
    the earlier kept ones vanishes against its norm.

    Returns the kept columns, the inverse over them (zero elsewhere), and one row per skipped column
    with the linear combination of columns that vanishes. The sweep uses only element-wise array
    operations, so it does not depend on a multi-threaded BLAS in the driver process.
    """
    p = xtx.shape[0]
    safe = np.where(norms > 0, norms, 1.0)
    a = xtx / (safe[:, None] * safe[None, :])
    kept, skipped = [], []
    for k in range(p):
        pivot = a[k, k]
        if norms[k] == 0 or pivot <= tol:
            skipped.append(k)
            continue
        kept.append(k)
        col = a[:, k].copy()
        row = a[k, :].copy()
        a = a - (col[:, None] * row[None, :]) / pivot
        a[k, :] = row / pivot
        a[:, k] = col / pivot
        a[k, k] = -1.0 / pivot
    inv = np.zeros((p, p))
    inv[np.ix_(kept, kept)] = -a[np.ix_(kept, kept)] / (safe[kept][:, None] * safe[kept][None, :])
    relations = np.zeros((len(skipped), p))
    for i, k in enumerate(skipped):
        relations[i, kept] = -a[kept, k] / safe[kept]
        relations[i, k] = 1.0 / safe[k]
    return kept, inv, relations


def _dot(values: Column, weights: Column) -> Column:
    """Sum of products of two arrays of equal length."""
    return F.aggregate(F.zip_with(values, weights, lambda v, w: v * w), F.lit(0.0), lambda acc, x: acc + x)


def _group_sums(df: DataFrame, response: str, design: Design, group: Term) -> DataFrame:
    """Per level of the group other than the baseline: its rows ``n``, the sums ``z`` of the small
    design's columns, and the sum ``y`` of the response. Hot levels are summed before the shuffle."""
    sums = [None] * design.p
    for (column, level), k in design.index.items():
        if column == INTERCEPT:
            value = F.lit(1.0)
        elif level is None:
            value = F.col(column).cast("double")
        else:
            value = F.when(F.col(column) == F.lit(level), F.lit(1.0)).otherwise(F.lit(0.0))
        sums[k] = F.sum(value)
    rows = df.where(F.col(group.column) != F.lit(group.baseline))
    return rows.groupBy(F.col(group.column).alias("level")).agg(
        F.count(F.lit(1)).cast("double").alias("n"), F.array(*sums).alias("z"), F.sum(F.col(response).cast("double")).alias("y")
    )


def _explained_by_groups(groups: DataFrame, p: int) -> tuple[np.ndarray, np.ndarray]:
    """The part of the small design's cross-products (with itself, with the response) that group
    means explain: the sums over groups of z z' / n and z y / n."""
    entries = groups.select("n", F.concat("z", F.array("y")).alias("s"))
    left = entries.select("n", "s", F.posexplode("s").alias("i", "a")).where(F.col("a") != 0.0)
    pairs = left.select("n", "i", "a", F.posexplode("s").alias("j", "b")).where(F.col("b") != 0.0)
    out = np.zeros((p + 1, p + 1))
    for r in pairs.groupBy("i", "j").agg(F.sum(F.col("a") * F.col("b") / F.col("n")).alias("v")).collect():
        out[r["i"], r["j"]] = r["v"]
    return out[:p, :p], out[:p, p]


def _aliased_groups(groups: DataFrame, relations: np.ndarray, tol: float = 1e-7) -> list:
    """The groups whose indicators are combinations of earlier columns, one per relation.

    Each relation combines small-design columns into one that is constant within every group, so it
    ties group indicators together; the last indicator with a part in it is the aliased one. It is
    then removed from the remaining relations. There are at most as many relations as small-design
    columns.
    """
    relations = relations.copy()
    found = []
    for i in range(len(relations)):
        part = _dot(F.col("z"), F.lit(relations[i].tolist())) / F.col("n")
        largest = groups.agg(F.max(F.abs(part))).first()[0]
        last = groups.where(F.abs(part) > F.lit(tol * largest)).orderBy(F.col("level").desc()).first()
        found.append(last)
        parts = (relations * np.array(last["z"])[None, :]).sum(axis=1)
        for j in range(i + 1, len(relations)):
            relations[j] -= relations[i] * parts[j] / parts[i]
    return found


@dataclass
class OlsFit:
    response: str
    design: Design  # the small design: every term but the group
    group: Term
    coef: list[float | None]
    xtx_inv: np.ndarray  # the small design's block of (X'X)^-1, zero for aliased terms
    effects: DataFrame  # per group: estimate and variance factor (null if aliased), leverage parts
    n: int
    rank: int
    rss: float
    tss: float

    @property
    def df_residual(self) -> int:
        return self.n - self.rank

    @property
    def sigma(self) -> float | None:
        return math.sqrt(self.rss / self.df_residual) if self.df_residual > 0 else None

    def _coef_or_zero(self, k: int) -> float:
        return self.coef[k] if self.coef[k] is not None else 0.0

    def _level_map(self, factor: str, values: dict[str, float]) -> Column:
        pairs = [x for lv, v in values.items() for x in (F.lit(lv), F.lit(float(v)))]
        if not pairs:
            return F.lit(0.0)
        return F.coalesce(F.try_element_at(F.create_map(*pairs), F.col(factor)), F.lit(0.0))

    def _small_fitted(self) -> Column:
        d = self.design
        expr = F.lit(self._coef_or_zero(d.index[(INTERCEPT, None)]) if d.has_intercept else 0.0)
        for num in d.numeric:
            expr = expr + F.lit(self._coef_or_zero(d.index[(num, None)])) * F.col(num)
        for f in d.factors:
            values = {lv: self._coef_or_zero(d.index[(f, lv)]) for lv in d.levels[f]}
            expr = expr + self._level_map(f, values)
        return expr

    def _row_dot(self, weights: Callable[[Column], Column]) -> Column:
        """Sum of the row's small-design values times ``weights`` of their positions.

        A row has one value per term, as all but one indicator of a factor are zero.
        """
        d = self.design
        total = weights(F.lit(d.index[(INTERCEPT, None)])) if d.has_intercept else F.lit(0.0)
        for num in d.numeric:
            total = total + F.col(num).cast("double") * weights(F.lit(d.index[(num, None)]))
        for f in d.factors:
            total = total + F.when(F.col(f"__at_{f}").isNotNull(), weights(F.col(f"__at_{f}"))).otherwise(F.lit(0.0))
        return total

    def _level_positions(self) -> dict[str, Column]:
        """Per factor, the position of the row's indicator in the small design; null for the baseline."""
        d, out = self.design, {}
        for f in d.factors:
            pairs = [F.lit(x) for lv in d.levels[f] for x in (lv, d.index[(f, lv)])]
            out[f"__at_{f}"] = F.try_element_at(F.create_map(*pairs), F.col(f)) if pairs else F.lit(None).cast("int")
        return out

    def with_fitted(self, df: DataFrame, leverage: bool = False) -> DataFrame:
        """Add ``fitted`` and, if asked, the leverage ``hat``. The join with the group effects leaves
        its strategy to Spark, which splits hot groups."""
        effects = self.effects.select(
            F.col("level").alias("__level"), F.col("estimate").alias("__effect"),
            F.col("cross").alias("__cross"), F.col("variance").alias("__variance"),
        )
        joined = df.join(effects, F.col(self.group.column) == F.col("__level"), "left")
        added = {"fitted": self._small_fitted() + F.coalesce(F.col("__effect"), F.lit(0.0))}
        if leverage:
            # With z the row's small-design values, V their block of the inverse and m its group's
            # means: z'Vz for the baseline and aliased groups, else 1/n + (z - m)'V(z - m).
            inverse = F.lit(self.xtx_inv.tolist())
            own = self._row_dot(lambda i: self._row_dot(lambda j: F.get(F.get(inverse, i), j)))
            shared = F.col("__variance") - F.lit(2.0) * self._row_dot(lambda i: F.get(F.col("__cross"), i))
            joined = joined.withColumns(self._level_positions())
            added["hat"] = own + F.coalesce(shared, F.lit(0.0))
        return joined.withColumns(added).drop(
            "__level", "__effect", "__cross", "__variance", *[f"__at_{f}" for f in self.design.factors]
        )

    def coefficients(self, spark: SparkSession) -> DataFrame:
        """One row per term: estimate, standard error, t and p value, and 95% interval."""
        df_res = self.df_residual
        small = spark.createDataFrame(
            [(name, self.coef[k], float(self.xtx_inv[k, k])) for k, name in enumerate(self.design.names)],
            "term string, estimate double, variance double",
        )
        grouped = self.effects.select(
            F.concat(F.lit(self.group.column), F.col("level")).alias("term"), "estimate", "variance"
        )
        terms = small.unionByName(grouped)
        if df_res <= 0:
            return terms.select("term", "estimate", *[F.lit(None).cast("double").alias(c) for c in (
                "std_error", "t_value", "p_value", "conf_low", "conf_high")])
        tq = t_quantile(0.975, df_res)

        @F.pandas_udf("double")
        def p_value(t: pd.Series) -> pd.Series:
            return t.map(lambda v: None if pd.isna(v) else t_two_sided_p(v, df_res)).astype("float64")

        estimate, error = F.col("estimate"), F.col("std_error")
        return (
            terms.withColumn(
                "std_error",
                F.when(estimate.isNotNull(), F.sqrt(F.greatest(F.lit(self.rss / df_res) * F.col("variance"), F.lit(0.0)))),
            )
            .withColumn("t_value", F.when(error > 0, estimate / error))
            .select(
                "term", "estimate", "std_error", "t_value", p_value("t_value").alias("p_value"),
                (estimate - F.lit(tq) * error).alias("conf_low"), (estimate + F.lit(tq) * error).alias("conf_high"),
            )
        )

    def summary(self, spark: SparkSession) -> DataFrame:
        n, rank, rss, tss = self.n, self.rank, self.rss, self.tss
        df_res = self.df_residual
        r2 = 1.0 - rss / tss if tss > 0 else None
        intercept = 1 if self.design.has_intercept else 0
        adj = 1.0 - (1.0 - r2) * (n - intercept) / df_res if r2 is not None and df_res > 0 else None
        sigma = self.sigma
        df_model = rank - intercept
        if df_model > 0 and df_res > 0 and rss > 0:
            stat = ((tss - rss) / df_model) / (rss / df_res)
            pval = f_upper_p(stat, df_model, df_res)
        else:
            stat, pval = None, None
        loglik = -0.5 * n * (math.log(2 * math.pi) + math.log(rss / n) + 1.0) if rss > 0 else None
        aic = -2.0 * loglik + 2.0 * (rank + 1) if loglik is not None else None
        bic = -2.0 * loglik + math.log(n) * (rank + 1) if loglik is not None else None
        return spark.createDataFrame(
            [(r2, adj, sigma, stat, pval, df_model, df_res, loglik, aic, bic, rss, n)],
            "r_squared double, adj_r_squared double, sigma double, statistic double, p_value double, "
            "df bigint, df_residual bigint, log_lik double, aic double, bic double, deviance double, nobs bigint",
        )

    def augment(self, df: DataFrame) -> DataFrame:
        """Per row: fitted, resid, hat, sigma_loo, cooksd, std_resid; rows keep their own columns."""
        rank, rss, df_res = self.rank, self.rss, self.df_residual
        s = self.sigma
        scored = self.with_fitted(df, leverage=True)
        scored = scored.withColumn("resid", F.col(self.response) - F.col("fitted"))
        usable = F.col("hat") < F.lit(1.0 - 1e-10)
        one_minus = F.lit(1.0) - F.col("hat")
        e2 = F.col("resid") * F.col("resid")
        loo_df = df_res - 1
        sigma_loo = (
            F.sqrt(F.greatest((F.lit(rss) - e2 / one_minus) / F.lit(float(loo_df)), F.lit(0.0)))
            if loo_df > 0
            else F.lit(None).cast("double")
        )
        if s:
            cooks = e2 * F.col("hat") / (F.lit(rank * s * s) * one_minus * one_minus)
            std_resid = F.col("resid") / (F.lit(s) * F.sqrt(one_minus))
        else:
            cooks = std_resid = F.lit(None).cast("double")
        return scored.withColumns(
            {
                "sigma_loo": F.when(usable, sigma_loo),
                "cooksd": F.when(usable, cooks),
                "std_resid": F.when(usable, std_resid),
            }
        )


def fit_ols(df: DataFrame, response: str, terms: list[Term]) -> OlsFit:
    """Fit ``response`` on ``terms`` over the complete rows of ``df``; the last term is the group.

    Rows are read four times, so pass a written table rather than a long computation.
    """
    *small, group = terms
    if group.kind != "factor":
        raise ValueError("the last term must be a factor")
    rows = complete_rows(df, response, terms)
    require_baselines(rows, [group])
    design = Design(small, factor_levels(rows, small))
    ensure_checkpoint_dir(df.sparkSession)
    groups = _group_sums(rows, response, design, group).checkpoint()

    xtx, xty, sy, syy, n = _cross_products(rows, response, design)
    norms = np.sqrt(np.clip(np.diag(xtx), 0.0, None))
    kept, _, _ = sweep(xtx, norms)
    used = np.zeros(design.p)
    used[kept] = 1.0
    mask = used[:, None] * used[None, :]

    # Without what the groups explain, columns that are constant within groups vanish too. Giving the
    # aliased groups' part back makes the matrix regular again.
    by_groups, y_by_groups = _explained_by_groups(groups, design.p)
    _, _, relations = sweep((xtx - by_groups) * mask, norms * used)
    tied = relations[[bool(np.any(r[kept] != 0.0)) for r in relations]]
    aliased = _aliased_groups(groups, tied)
    for g in aliased:
        z = np.array(g["z"])
        by_groups = by_groups - z[:, None] * z[None, :] / g["n"]
        y_by_groups = y_by_groups - z * g["y"] / g["n"]
    # The aliased columns are known by now, so nothing but zero columns is skipped here.
    _, inv, _ = sweep((xtx - by_groups) * mask, norms * used, tol=0.0)
    beta = (inv * (xty - y_by_groups)[None, :]).sum(axis=1)
    coef = [float(beta[k]) if used[k] else None for k in range(design.p)]

    means = F.transform("z", lambda v: v / F.col("n"))
    own = ~F.col("level").isin([g["level"] for g in aliased])
    effects = (
        groups.withColumn("m", means)
        .withColumn("cross", F.transform(F.lit(inv.tolist()), lambda row: _dot(row, F.col("m"))))
        .select(
            "level",
            F.when(own, F.col("y") / F.col("n") - _dot(F.col("m"), F.lit(beta.tolist()))).alias("estimate"),
            F.when(own, F.col("cross")).alias("cross"),
            F.when(own, F.lit(1.0) / F.col("n") + _dot(F.col("m"), F.col("cross"))).alias("variance"),
        )
        .checkpoint()
    )
    rank = len(kept) + groups.count() - len(aliased)
    fit = OlsFit(response, design, group, coef, inv, effects, n, rank, 0.0, 0.0)
    mean = sy / n if n else 0.0
    resid = F.col(response) - F.col("fitted")
    sums = fit.with_fitted(rows).agg(
        F.sum(resid * resid).alias("rss"),
        F.sum(F.pow(F.col(response) - F.lit(mean), 2)).alias("tss"),
    ).first()
    fit.rss = float(sums["rss"] or 0.0)
    fit.tss = float(sums["tss"] or 0.0) if design.has_intercept else float(syy)
    return fit


def design_long(df: DataFrame, terms: list[Term], id_cols: list[str]) -> DataFrame:
    """One row per (model row, design column) with a non-zero entry."""
    entries = []
    if any(t.kind == "intercept" for t in terms):
        entries.append(F.struct(F.lit(INTERCEPT).alias("column"), F.lit(1.0).alias("value")))
    for t in terms:
        if t.kind == "numeric":
            entries.append(F.struct(F.lit(t.column).alias("column"), F.col(t.column).cast("double").alias("value")))
        elif t.kind == "factor":
            is_level = F.col(t.column) != F.lit(t.baseline)
            entries.append(
                F.when(
                    is_level,
                    F.struct(F.concat(F.lit(t.column), F.col(t.column)).alias("column"), F.lit(1.0).alias("value")),
                )
            )
    exploded = df.select(*id_cols, F.explode(F.array(*entries)).alias("__e"))
    return exploded.where(F.col("__e").isNotNull() & (F.col("__e.value") != F.lit(0.0))).select(
        *id_cols, "__e.column", "__e.value"
    )
