"""The earnings equation: how labour income depends on age, education, gender and occupation."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstat.constants import INCOME_NOT_REPORTED
from laborstat.functions import occupation_code
from laborstat.sources.tables import written_table

# Name of each term's group and the column with its codes.
CODES = {"education": "education", "gender": "gender", "occupation": "occupation"}


def _earners(responses: DataFrame) -> DataFrame:
    """Number, mean and squared deviations of log income for each combination of characteristics."""
    log_income = F.log(F.col("ingreso_laboral").cast("double"))
    return (
        responses.where((F.col("ingreso_laboral") > 0) & (F.col("ingreso_laboral") != INCOME_NOT_REPORTED))
        .select(
            "edad",
            F.substring("nivel_de_instruccion", 1, 2).alias("education"),
            F.substring("genero", 1, 1).alias("gender"),
            occupation_code().alias("occupation"),
            log_income.alias("y"),
        )
        .dropna()
        .groupBy("edad", *CODES)
        .agg(F.count("y").alias("n"), F.avg("y").alias("mean"), (F.var_pop("y") * F.count("y")).alias("within"))
    )


def _solve(xx: np.ndarray, xy: np.ndarray, yy: float, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Coefficients and their covariance; NaN where the rows don't determine them."""
    k = len(xx)
    size = np.sqrt(np.diag(xx))
    size[size == 0] = 1
    scaled = xx / np.outer(size, size)
    if np.linalg.matrix_rank(scaled, hermitian=True) < k:
        return np.full(k, np.nan), np.full((k, k), np.nan)
    inverse = np.linalg.inv(scaled) / np.outer(size, size)
    beta = np.linalg.solve(scaled, xy / size) / size
    variance = max(yy - beta @ xy, 0.0) / (n - k) if n > k else np.nan
    return beta, inverse * variance


def earnings_equation(responses: DataFrame) -> DataFrame:
    """Least squares of the logarithm of labour income on age, age squared, and 0/1 terms for the codes of
    education, gender and occupation (all but the smallest code of each).

    One row per term: its coefficient, its classical standard error and the number
    of rows used. Both values are NULL when the rows don't determine them.

    The rows are first reduced to one per combination of characteristics. Spark
    sums the products of every pair of terms over these; each row has only six
    terms that aren't 0. The driver gets one sum per pair of terms and solves the
    small system. Age and log income are centred while summing, which keeps the
    sums accurate, and the results are converted back.
    """
    spark = responses.sparkSession
    cells = written_table(_earners(responses), "earners")
    n, age, level = cells.agg(
        F.coalesce(F.sum("n"), F.lit(0)),
        F.coalesce(F.round(F.sum(F.col("n") * F.col("edad")) / F.sum("n")), F.lit(0.0)),
        F.coalesce(F.sum(F.col("n") * F.col("mean")) / F.sum("n"), F.lit(0.0)),
    ).first()
    centred = F.col("edad") - F.lit(age)
    terms = {"intercept": F.lit(1.0), "edad": centred, "edad_squared": centred * centred}
    terms = [F.struct(F.lit(name).alias("term"), value.alias("value")) for name, value in terms.items()]
    terms += [
        F.struct(F.concat(F.lit(f"{group}_"), F.col(column)).alias("term"), F.lit(1.0).alias("value"))
        for group, column in CODES.items()
    ]
    y = F.col("mean") - F.lit(level)
    own = F.struct(F.lit("y").alias("term"), y.alias("value"))
    products = (
        cells.withColumn("terms", F.array(*terms, own))
        .select("n", "terms", F.explode("terms").alias("a"))
        .select("n", "a", F.explode("terms").alias("b"))
        .groupBy(F.col("a.term").alias("a"), F.col("b.term").alias("b"))
        .agg(F.sum(F.col("n") * F.col("a.value") * F.col("b.value")).alias("total"))
    )
    sums = {(row.a, row.b): row.total for row in products.collect()}
    within = cells.agg(F.coalesce(F.sum("within"), F.lit(0.0))).first()[0]

    names = ["intercept", "edad", "edad_squared"]
    for group in CODES:
        names += sorted(a for a, b in sums if a == b and a.startswith(f"{group}_"))[1:]
    xx = np.array([[sums.get((a, b), 0.0) for b in names] for a in names])
    xy = np.array([sums.get((a, "y"), 0.0) for a in names])
    beta, covariance = _solve(xx, xy, sums.get(("y", "y"), 0.0) + within, n)

    # b0 + b1 (edad - age) + b2 (edad - age)^2, written out in powers of edad
    back = np.eye(len(names))
    back[0, 1:3] = -age, age * age
    back[1, 2] = -2 * age
    beta = back @ beta
    beta[0] += level
    errors = np.sqrt(np.diag(back @ covariance @ back.T))
    rows = [
        (name, *(None if np.isnan(v) else float(v) for v in (b, error)), n) for name, b, error in zip(names, beta, errors)
    ]
    return spark.createDataFrame(rows, "term string, coefficient double, std_error double, n long")
