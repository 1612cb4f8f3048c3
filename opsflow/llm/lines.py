"""Removing repeated and nearly repeated lines from a corpus, with built-in functions only.

Lines are compared by their words, without case or punctuation. Edit distance alone decides which
are alike.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from opsflow.llm.documents import select_keyed_texts, flatten_row_struct, join_findings
from opsflow.llm.edit_groups import HOT_BUCKET_SIZE, find_duplicate_positions
from opsflow.operators.relational import compute_once
from opsflow.scratch import Workspace

# Naming a-z spares most characters the look-up of their category.
LETTERS = r"a-z\p{LD}\p{M}"
# Words with only spaces between them. A match for each single word would cost much more.
PHRASE_PATTERN = f"[{LETTERS}](?:[{LETTERS} ]*[{LETTERS}])?"
MIN_SIMILARITY = 0.8


def dedup_lines(
    docs: DataFrame,
    min_similarity: float = MIN_SIMILARITY,
    crowd_size: int = HOT_BUCKET_SIZE,
) -> DataFrame:
    """Every row of `docs` without its duplicate lines in `text`, with `n_lines` and `n_removed`.

    Two lines are linked if their edit similarity, 1 - word edits / words of the longer line, is at
    least `min_similarity`. Of each connected group only the first occurrence stays, by `doc_id`
    (null first) and line number. `crowd_size` decides how links are found, never which.

    Lines without words, such as blank ones, always stay. A null text stays null and has no lines.
    Rows that repeat both id and text are one document, so they keep the same lines.
    """
    workspace = Workspace(docs.sparkSession, "lines")
    lines = workspace.store(_get_distinct_lines(select_keyed_texts(docs)))
    later = find_duplicate_positions(
        lines.filter("n_words > 0"), min_similarity, crowd_size
    )

    marks = lines.selectExpr("place", "true AS first").union(
        later.selectExpr("place", "false")
    )
    kept = marks.groupBy(F.col("place.doc").alias("doc")).agg(
        F.expr("""sort_array(array_except(
            collect_list(IF(first, place.line_no, NULL)),
            collect_list(IF(first, NULL, place.line_no))
        )) AS kept""")
    )
    kept = workspace.store(kept)
    workspace.release(lines)
    # The line numbers are a small fraction of the texts, which a sort would have to move.
    rows = join_findings(docs, kept.hint("shuffle_hash"))
    rows = rows.withColumn("kept", F.coalesce("kept", F.array()))
    rows = compute_once(rows, lines=F.split("row.text", "\n"))
    return flatten_row_struct(
        rows,
        text=F.expr(
            "IF(lines IS NULL, NULL, array_join(transform(kept, i -> lines[i]), '\\n'))"
        ),
        n_lines=F.expr("coalesce(size(lines), 0L)"),
        n_removed=F.expr("coalesce(size(lines) - size(kept), 0L)"),
    )


def _get_distinct_lines(texts: DataFrame) -> DataFrame:
    """One row per distinct wording: an `id`, its first `place`, its `words` and `n_words`.

    A line without words is distinct from all others.
    """
    lines = texts.select(
        "doc", F.posexplode(F.split("text", "\n")).alias("line_no", "line")
    )
    phrases = F.regexp_extract_all(F.lower("line"), F.lit(PHRASE_PATTERN), 0)
    n_spaces = "octet_length(words) - octet_length(replace(words, ' '))"
    return (
        compute_once(lines, spaced=F.array_join(phrases, " "))
        .selectExpr(
            "struct(doc, line_no) AS place",
            "IF(contains(spaced, '  '), regexp_replace(spaced, ' +', ' '), spaced) AS words",
        )
        .groupBy("words", F.expr("IF(words = '', place, NULL)"))
        .agg(F.min("place").alias("place"))
        .withColumn("n_words", F.expr(f"IF(words = '', 0, {n_spaces} + 1)"))
        .select(
            F.monotonically_increasing_id().alias("id"), "place", "words", "n_words"
        )
    )
