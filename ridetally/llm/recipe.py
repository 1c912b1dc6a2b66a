"""The standard training mixture."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from ridetally.llm.mixing import Recipe

# Documents have a source column but no domain. Unlisted sources default to web.
DOMAIN_SOURCES = {
    "news": ("src8", "src9", "src10", "src11", "src12"),
    "books": ("src13", "src14", "src15", "src16"),
    "science": ("src17", "src18", "src19"),
}
DEFAULT_DOMAIN = "web"
RECIPE = Recipe(
    weights={
        "domain": {"web": 45, "news": 20, "books": 20, "science": 15},
        "lang": {"en": 10, "de": 4, "fr": 4, "es": 3},
        "source": {},
    },
    max_epochs=2,
)


def with_domains(docs: DataFrame) -> DataFrame:
    """Add or replace ``domain``, derived from each document's ``source``."""
    cases = [
        when(col("source").isin(*sources), name)
        for name, sources in DOMAIN_SOURCES.items()
    ]
    return docs.withColumn("domain", coalesce(*cases, lit(DEFAULT_DOMAIN)))
