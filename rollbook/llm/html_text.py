"""Extract the main text from web pages.

Each page is flattened into blocks, and a decision tree classifies each block by the word count and
link density of the block and its neighbours (Kohlschütter, Fankhauser and Nejdl, "Boilerplate
detection using shallow text features", WSDM 2010). Article and boilerplate hints in the markup are
also used as features, since counts alone cannot distinguish a user comment from an article paragraph.
"""

from importlib.resources import files

import pyarrow as pa
from pyarrow import csv
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rollbook.llm.corpus import bound, sanitize_text, with_derived_columns
from rollbook.llm.html_blocks import BLOCK_TYPE, flatten
from rollbook.llm.tasks import apply_arrow_udf
from rollbook.llm.thresholds import DecisionTree, fit_decision_tree

_FLAGS = (
    "in_furniture",
    "in_article",
    "beside_article",
    "is_headline",
    "before_headline",
)


def labelled_blocks(spark: SparkSession) -> DataFrame:
    """Load the bundled training set of hand-labelled blocks from a few synthetic pages."""
    with (files(__package__) / "labelled_blocks.csv").open("rb") as source:
        table = csv.read_csv(source)
    return spark.createDataFrame(
        table.append_column("position", pa.array(range(len(table))))
    )


def train_block_tree(
    labelled: DataFrame, max_depth: int = 9, max_pages: int = 500
) -> DecisionTree:
    """Fit a decision tree on up to ``max_pages`` pages with the :func:`labelled_blocks` schema.

    Blocks containing nulls are dropped. If no training blocks remain, the tree keeps every block.
    """
    flags = {
        name: F.col(name).cast("boolean")
        for name in ("in_article", "in_furniture", "main")
    }
    columns = ["position", "words", "link_words", "heading", *flags]
    sorted_blocks = F.sort_array(F.collect_list(F.struct(*columns))).alias("blocks")
    pages = (
        labelled.dropna(subset=columns)
        .withColumns(flags)
        .groupBy("page")
        .agg(sorted_blocks)
    )
    sample = pages.orderBy(F.xxhash64("page")).limit(max_pages)
    blocks = F.col("blocks")
    features = _build_block_features(blocks, F.col("pos"), _find_page_landmarks(blocks))
    examples = sample.select("blocks", F.posexplode("blocks")).withColumns(features)
    training_data = examples.select(*features, "col.main").toPandas()
    return fit_decision_tree(
        training_data.drop(columns="main"), training_data["main"], max_depth, _FLAGS
    )


def extract_main_text(
    pages: DataFrame, tree: DecisionTree, html_column: str = "html"
) -> DataFrame:
    """Add a ``text`` column of the blocks classified as main content, space-separated in page order.

    Scripts, styles, controls and hidden elements are always excluded. Character references are
    decoded, and whitespace within a block is collapsed. Malformed markup is parsed on a best-effort
    basis; a null or empty page yields an empty string. Rows are processed independently, with no shuffle.
    """

    def flatten_batch(html_batch: pa.Array) -> list[list[tuple]]:
        return [flatten(html) for html in html_batch.to_pylist()]

    def build_text_column(blocks: Column) -> dict[str, Column]:
        def filter_main_blocks(landmarks: Column) -> Column:
            return F.filter(
                blocks,
                lambda _, n: tree.verdict(_build_block_features(blocks, n, landmarks)),
            )

        return {
            "text": F.array_join(
                bound(_find_page_landmarks(blocks), filter_main_blocks)["text"], " "
            )
        }

    parsed_blocks = apply_arrow_udf(
        flatten_batch, f"array<{BLOCK_TYPE}>", sanitize_text(html_column)
    )
    return with_derived_columns(pages, parsed_blocks, build_text_column)


def _find_page_landmarks(blocks: Column) -> Column:
    """Return a struct with the page's ``has_article`` flag and ``headline`` position (-1 if none).

    The headline is the first ``h1`` in the article, or else the first one outside boilerplate.
    """

    def score_headline(block: Column) -> Column:
        score = F.when(block["in_article"], 2).when(~block["in_furniture"], 1)
        return F.when(block["heading"] == 1, score)

    scores = F.transform(blocks, score_headline)
    headline_position = (
        F.coalesce(F.array_position(scores, F.array_max(scores)), F.lit(0)) - 1
    )
    has_article = F.exists(blocks, lambda block: block["in_article"])
    return F.struct(
        has_article.alias("has_article"), headline_position.alias("headline")
    )


def _build_block_features(
    blocks: Column, position: Column, landmarks: Column
) -> dict[str, Column]:
    current_block = blocks[position]
    headline_position = landmarks["headline"]
    outside_article = landmarks["has_article"] & ~current_block["in_article"]
    position_flags = (
        outside_article,
        position == headline_position,
        position < headline_position,
    )
    flags = (
        current_block["in_furniture"],
        current_block["in_article"],
        *position_flags,
    )
    features = {name: flag.cast("int") for name, flag in zip(_FLAGS, flags)}
    for prefix, offset in (("", 0), ("previous_", -1), ("next_", 1)):
        block = F.get(blocks, position + offset)
        link_density = F.try_divide(block["link_words"], block["words"])
        features[f"{prefix}link_density"] = F.coalesce(link_density, F.lit(0))
        features[f"{prefix}words"] = F.coalesce(block["words"], F.lit(0))
    return features
