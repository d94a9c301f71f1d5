"""Multiplicative rate models: a base rate times one multiplier per factor, such as route or client.

A factor may have millions of distinct values, too many for a weight vector on one machine. A model is
therefore stored as tables, fitted with aggregations and applied with joins. Sums use decimal arithmetic
so that they are independent of row order and the same data always produces the same model.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trunkline.operators.frames import look_up
from trunkline.sinks.store import Store, Table
from trunkline.workspace import checkpoint

_EXACT_DECIMAL_TYPE = "decimal(28,8)"


@dataclass(frozen=True)
class Factor:
    """A categorical feature with one multiplier per distinct value of ``columns`` (name to type), including null.

    ``prior`` is a pseudocount added to both the observed and expected event counts. It shrinks the
    multipliers of rare values towards 1.
    """

    name: str
    columns: dict[str, str]
    prior: float


@dataclass(frozen=True)
class RateModel:
    """Predicts events per trial. Factors are fitted in order, each on the residual of the previous ones."""

    name: str
    factors: Sequence[Factor]

    def fit(self, store: Store, examples: DataFrame) -> None:
        """Fit on rows with the factor columns, ``trials`` and ``events``, and commit the model to the store."""
        factor_cols = sorted(
            {column for factor in self.factors for column in factor.columns}
        )
        sum_exprs = [
            F.expr(f"sum(CAST({name} AS {_EXACT_DECIMAL_TYPE})) AS {name}")
            for name in ("trials", "events")
        ]
        totals = checkpoint(examples.groupBy(*factor_cols).agg(*sum_exprs))
        base_rate_sql = (
            "coalesce(try_divide(double(sum(events)), double(sum(trials))), 0) AS rate"
        )
        store.replace(self._level_table(), totals.selectExpr(base_rate_sql))
        totals = self._with_level(store, totals)
        for factor in self.factors:
            observed_sql = "double(sum(events))"
            expected_sql = f"double(sum(CAST(trials * rate AS {_EXACT_DECIMAL_TYPE})))"
            multiplier = F.expr(
                f"({observed_sql} + {factor.prior}) / ({expected_sql} + {factor.prior}) AS multiplier"
            )
            store.replace(
                self._factor_table(factor),
                totals.groupBy(*factor.columns).agg(multiplier),
            )
            totals = self._with_factor(store, totals, factor)
        store.commit()

    def predict(self, store: Store, df: DataFrame) -> DataFrame:
        """Add the stored model's ``rate`` to rows with the factor columns. Unseen values get a multiplier of 1."""
        df = self._with_level(store, df)
        for factor in self.factors:
            df = self._with_factor(store, df, factor)
        return df

    def _level_table(self) -> Table:
        return Table(f"{self.name}_level", "rate double")

    def _factor_table(self, factor: Factor) -> Table:
        key_schema = ", ".join(
            f"{name} {data_type}" for name, data_type in factor.columns.items()
        )
        return Table(
            f"{self.name}_by_{factor.name}", f"{key_schema}, multiplier double"
        )

    def _with_level(self, store: Store, df: DataFrame) -> DataFrame:
        base_rate_row = store.read(self._level_table()).first()
        if base_rate_row is None:
            raise LookupError(f"{store.uri} holds no {self.name}")
        return df.withColumn("rate", F.lit(base_rate_row.rate))

    def _with_factor(self, store: Store, df: DataFrame, factor: Factor) -> DataFrame:
        df = look_up(
            df, store.read(self._factor_table(factor)), list(factor.columns), "left"
        )
        return df.withColumn("rate", F.expr("rate * coalesce(multiplier, 1)")).drop(
            "multiplier"
        )
