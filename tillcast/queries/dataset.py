"""Medallion layers derived lazily from a data folder's input tables."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillcast.domain import CATEGORIES, NATIONAL_GEO, PROVINCES
from tillcast.models.ensemble import TreeEnsemble
from tillcast.operators import (
    accuracy,
    extracts,
    features,
    importance,
    messages,
    retail,
    signals,
)
from tillcast.sources.inputs import read_input, stream_input
from tillcast.sources.scratch import materialize

# Monthly run date used by the predefined queries. It determines the backtest window.
RUN_DATE = date(2026, 6, 1)
BACKTEST_WINDOW = accuracy.BacktestWindow.for_run(RUN_DATE)


@dataclass(frozen=True)
class Dataset:
    """Lazy DataFrames over one data folder. Only model loading and signal counting run eagerly.

    References to a table within one query plan normally reuse a scan and a shuffle. When they cannot,
    set `store_silver` or `store_gold` to materialize the retail panel or the features once in a scratch table.
    """

    spark: SparkSession
    folder: str
    store_silver: bool = False
    store_gold: bool = False

    def table(self, name: str, optional: bool = False) -> DataFrame:
        """Read an input table."""
        return read_input(self.spark, self.folder, name, optional)

    def stream(self, name: str) -> DataFrame:
        """Read an input table as a streaming DataFrame."""
        return stream_input(self.spark, self.folder, name)

    def retail_in_scope(
        self,
        categories: Sequence[str] = CATEGORIES,
        provinces: Sequence[str] = PROVINCES,
    ) -> DataFrame:
        """Return typed retail rows for the selected series. Filtering before casting enables predicate pushdown."""
        return retail.cast_retail(
            self.table("retail_landing").filter(retail.in_scope(categories, provinces))
        )

    @cached_property
    def collected_retail(self) -> DataFrame:
        """Retail extracts standardized to the landing schema."""
        return extracts.standardize_retail(self.table("retail_extract"))

    @cached_property
    def bronze_retail(self) -> DataFrame:
        """All landed retail rows, cast to the bronze schema."""
        return retail.cast_retail(self.table("retail_landing"))

    @cached_property
    def bronze_signals(self) -> DataFrame:
        """All landed signal rows, cast to the bronze schema."""
        return signals.cast_signals(self.table("signal_landing"))

    @cached_property
    def signals_in_scope(self) -> DataFrame:
        """Typed signal rows applicable to a forecast series, filtered before casting."""
        scope_filter = retail.in_scope(CATEGORIES, (*PROVINCES, NATIONAL_GEO))
        return signals.cast_signals(self.table("signal_landing").filter(scope_filter))

    @cached_property
    def silver_retail(self) -> DataFrame:
        """Cleaned retail panel with one valid value per series and month."""
        panel = retail.clean_retail(self.retail_in_scope())
        return materialize(panel) if self.store_silver else panel

    @cached_property
    def silver_signals(self) -> DataFrame:
        """Signals by province."""
        return signals.expand_national_to_provinces(self.bronze_signals)

    @cached_property
    def gold(self) -> DataFrame:
        """The feature table."""
        gold = features.build_features(self.silver_retail)
        return materialize(gold) if self.store_gold else gold

    @cached_property
    def enriched(self) -> DataFrame:
        """The feature table enriched with lagged signals."""
        return signals.add_lagged_signals(self.gold, self.signals_in_scope)

    @cached_property
    def champion(self) -> TreeEnsemble:
        """The champion model, loaded from its input table."""
        return TreeEnsemble.from_table(self.table("champion_trees"))

    @cached_property
    def scored_holdout(self) -> DataFrame:
        """The last twelve months of features with the champion's predictions."""
        return self.champion.score(accuracy.select_holdout(self.gold))

    @cached_property
    def accuracy(self) -> DataFrame:
        """The champion's holdout error by category."""
        return accuracy.category_errors(self.scored_holdout)

    @cached_property
    def backtest(self) -> DataFrame:
        """The champion's predictions and errors over the backtest window."""
        return accuracy.backtest(
            self.champion.score(self.gold), BACKTEST_WINDOW, RUN_DATE
        )

    @cached_property
    def importance(self) -> DataFrame:
        """The champion's mean SHAP values by category and feature."""
        return importance.compute_category_attributions(self.gold, self.champion)

    @cached_property
    def texts(self) -> DataFrame:
        """Logged exchanges with their message and answer text, including duplicates."""
        return messages.extract_texts(self.table("agent_exchanges"))

    @cached_property
    def screened(self) -> DataFrame:
        """The exchanges in `texts` with their guardrail verdicts."""
        return messages.apply_guardrail(self.texts)
