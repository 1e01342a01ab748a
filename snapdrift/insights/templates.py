"""Log template mining, with `<*>` as the wildcard for variable tokens.

Messages are first normalized to shapes, by masking every token that contains a digit, and counted.
Other tokens are treated as variable where many distinct tokens follow the same one (as in Drain; He
et al., 2017). The most frequent of the resulting candidates become the templates, and each shape is
assigned the most frequent template that matches it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    coalesce,
    col,
    count,
    desc,
    get,
    lit,
    max_by,
    posexplode,
    regexp_extract,
    regexp_replace,
    rlike,
    split,
    struct,
    substring_index,
    when,
    xxhash64,
)

from snapdrift.functions.columns import ColumnOrName, collect_ordered_list
from snapdrift.functions.text import format_template, replace_literal, text_if
from snapdrift.operators.joins import join_skewed
from snapdrift.sources.scratch import materialize

WILDCARD = "<*>"

# A position with more distinct tokens than this is variable. A dominant token there stays literal.
MAX_ALTERNATIVES = 5
DOMINANT_SHARE = 0.5

# Number of top templates overall to keep, in addition to the top template for each first word.
EXTRA_TEMPLATES = 60


def mask_numeric_tokens(message: ColumnOrName) -> Column:
    """Return a message's first line, replacing each token that contains a digit with a wildcard."""
    first_line = regexp_extract(message, r"\A[^\r\n]*+", 0)
    return regexp_replace(first_line, r"(?<![^ ])[^ 0-9]*+[0-9][^ ]*+", WILDCARD)


def _first_word(text: ColumnOrName) -> Column:
    return substring_index(text, " ", 1).alias("first_word")


def _build_candidate_templates(shapes: DataFrame) -> DataFrame:
    """Mask the variable tokens of each shape, and sum `n_rows` per resulting `template`."""
    position_key = ["first_word", "offset", "previous"]
    tokens = (
        shapes.select("*", _first_word("shape"), split("shape", " ").alias("words"))
        .select("*", posexplode("words").alias("offset", "word"))
        .select(
            xxhash64("shape").alias("shape_id"),
            "n_rows",
            "first_word",
            "offset",
            coalesce(get("words", col("offset") - 1), lit("")).alias("previous"),
            "word",
        )
    )
    variable_positions = (
        tokens.groupBy(*position_key, "word")
        .agg(F.sum("n_rows").alias("n_rows"))
        .groupBy(*position_key)
        .agg(
            count("*").alias("n_alternatives"),
            when(
                F.max("n_rows") > F.sum("n_rows") * DOMINANT_SHARE,
                max_by("word", "n_rows"),
            ).alias("dominant"),
        )
        .filter(col("n_alternatives") > MAX_ALTERNATIVES)
    )
    is_variable = col("n_alternatives").isNotNull() & ~col("word").eqNullSafe(
        col("dominant")
    )
    masked = array_join(
        collect_ordered_list(text_if(is_variable, WILDCARD, col("word")), ["offset"]),
        " ",
    )
    collapsed = regexp_replace(masked, r"(?<![^ ])<\*>(?: <\*>(?![^ ]))++", WILDCARD)
    return (
        join_skewed(tokens, variable_positions, position_key, "left")
        .groupBy("shape_id", "first_word", "n_rows")
        .agg(collapsed.alias("template"))
        .groupBy("first_word", "template")
        .agg(F.sum("n_rows").alias("n_rows"))
    )


def _template_to_regex(template: Column) -> Column:
    escaped = regexp_replace(template, r"\p{Punct}", r"\\$0")
    return format_template(
        r"(?s)\A(?>{}\z)", replace_literal(escaped, r"\<\*\>", ")(?>.*?")
    )


def learn_templates(shapes: DataFrame) -> DataFrame:
    """Add the `template` of each distinct `shape`, given its `n_rows`. `shapes` is read repeatedly.

    A shape that matches no selected template falls back to its first word followed by a wildcard.
    """
    candidates = materialize(_build_candidate_templates(shapes))
    # No other template can match a single-word message, so its own must always be selected.
    is_single_word = col("template") == col("first_word")
    top_per_first_word = (
        candidates.groupBy("first_word")
        .agg(F.max(struct(is_single_word, "n_rows", "template")).alias("best"))
        .select("first_word", "best.template", "best.n_rows")
    )
    top_overall = candidates.orderBy(desc("n_rows"), "template").limit(EXTRA_TEMPLATES)
    entry = struct("template", _template_to_regex(col("template")).alias("regex"))
    selected = (
        top_per_first_word.unionByName(top_overall)
        .groupBy("first_word")
        .agg(
            array_distinct(collect_ordered_list(entry, [-col("n_rows")])).alias(
                "listed"
            )
        )
    )
    matches = F.filter("listed", lambda candidate: rlike("shape", candidate["regex"]))
    template = coalesce(
        get(matches, 0)["template"], format_template("{} " + WILDCARD, "first_word")
    )
    return join_skewed(
        shapes.select("*", _first_word("shape")), selected, "first_word"
    ).select(*shapes.columns, template.alias("template"))
