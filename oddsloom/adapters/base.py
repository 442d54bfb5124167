"""Base classes for adapters."""

from __future__ import annotations

from abc import ABC, abstractmethod
from typing import ClassVar

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce

from oddsloom.operators.units import (
    conform_to_units,
    conform_editions,
    conform_long_editions,
)


class Adapter(ABC):
    """Normalises a publisher's input to ``p_b`` and ``p_a`` per unit: ``decode``, ``chances``, then a join to units."""

    match_on: ClassVar[str] = "unit_name"
    repeats_labels: ClassVar[bool] = False
    long_editions: ClassVar[bool] = False

    def decode(self, raw: DataFrame) -> DataFrame:
        """Parse the publisher's format. Unparseable rows are kept and flagged with a ``problem``."""
        return raw

    def problems(self, decoded: DataFrame) -> DataFrame | None:
        """Return the rows that failed to parse, or None if this format has no parse errors to report."""
        return None

    def editions(self, decoded: DataFrame) -> DataFrame | None:
        """Return the successfully parsed editions, or None if the input yields a single forecast per contest."""
        return None

    @abstractmethod
    def chances(self, decoded: DataFrame, units: DataFrame) -> DataFrame:
        """Return win probabilities with the publisher's labels normalised, but not yet validated against the units."""

    def forecasts(
        self, decoded: DataFrame, units: DataFrame, mark_superseded: bool = False
    ) -> DataFrame:
        """Join the probabilities to the units, keeping unmatched rows from both sides.

        With ``mark_superseded``, inputs that have editions also get a ``superseded`` column that flags rows whose
        edition has been replaced by a newer one.
        """
        probabilities = self.chances(decoded, units)
        editions = self.editions(decoded)
        if editions is None:
            return conform_to_units(
                probabilities, units, self.match_on, self.repeats_labels
            )
        conform = conform_long_editions if self.long_editions else conform_editions
        conformed = conform(probabilities, units, self.match_on, editions)
        return conformed if mark_superseded else conformed.drop("superseded")


class DocumentAdapter(Adapter):
    """Base adapter for ingested files or fetched pages, where each document is one edition.

    ``decode`` returns ``contest_id``, ``edition_id`` and the document's ``location``, ``problem`` and content.
    It may add a ``warning``, which is reported like a problem but does not exclude the document. A valid document may
    span several rows, each holding a chunk of its content.
    """

    def problems(self, decoded: DataFrame) -> DataFrame:
        if "warning" in decoded.columns:
            decoded = decoded.withColumn("problem", coalesce("problem", "warning"))
        return decoded.filter("problem IS NOT NULL").select(
            "contest_id", "edition_id", "location", "problem"
        )

    def readable(self, decoded: DataFrame) -> DataFrame:
        """Return the decoded documents that have no ``problem``."""
        return decoded.filter("problem IS NULL").drop("location", "problem", "warning")

    def editions(self, decoded: DataFrame) -> DataFrame:
        return self.readable(decoded)
