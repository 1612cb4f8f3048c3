"""Synthetic test documents and the edge-case rows that every operator must handle."""

from random import Random

import pyarrow as pa

DOCUMENTS_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
# Names that collide with the operators' internal columns.
CONFLICTING_COLUMNS = (
    "doc",
    "row",
    "key_hash",
    "count",
    "block",
    "lines",
    "fingerprint",
    "rate",
    "odd.name",
)


def generate_text(seed, n_words, prefix="w", vocabulary=3000):
    """Generate synthetic text with Zipf-like word frequencies, as in natural language."""
    random = Random(f"{seed}")
    return " ".join(
        f"{prefix}{int(vocabulary ** random.random())}" for _ in range(n_words)
    )


def make_frame(spark, schema, rows):
    """Create a DataFrame from tuples, filling missing trailing values with nulls."""
    records = [dict(zip(schema.names, row, strict=False)) for row in rows]
    return spark.createDataFrame(pa.Table.from_pylist(records, schema)).coalesce(2)


def make_documents(spark, rows):
    return make_frame(spark, DOCUMENTS_SCHEMA, rows)


def with_conflicting_columns(df):
    return df.selectExpr("*", *(f"'mine' AS `{name}`" for name in CONFLICTING_COLUMNS))


def assert_conflicting_columns_preserved(rows):
    assert {row[name] for row in rows for name in CONFLICTING_COLUMNS} == {"mine"}


def edge_case_rows(first_id=9000):
    """Return null, empty, blank and very long texts, a null id, and a duplicate id and row."""
    texts = [
        None,
        "",
        " \t\r\n\x0b\x0c",
        "one",
        "É 字 😀 x",
        generate_text("long", 40_000),
    ]
    duplicate_row = (first_id + 10, generate_text("repeated", 40))
    return [
        *enumerate(texts, first_id),
        (None, generate_text("nameless", 40)),
        (first_id + 10, generate_text("same id", 40)),
        duplicate_row,
        duplicate_row,
    ]


def brute_force_components(nodes, has_edge):
    """Map each node to the smallest node in its connected component by checking all pairs."""
    label = {node: node for node in nodes}
    for a in label:
        for b in label:
            if label[a] != label[b] and a < b and has_edge(a, b):
                low, high = sorted((label[a], label[b]))
                label.update({node: low for node in label if label[node] == high})
    return label


def edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, y in enumerate(b):
            row.append(min(prev_row[j] + (x != y), prev_row[j + 1] + 1, row[j] + 1))
    return row[-1]


def make_cluster_with_outliers():
    """Return 300 near-duplicate 40-word lines, one matching only the last, and a separate pair."""
    cluster = [[*(f"f{i}" for i in range(38)), f"a{n}", f"b{n}"] for n in range(300)]
    neighbor = [*(f"c{i}" for i in range(8)), *cluster[-1][8:]]
    isolated_pair = [
        [*cluster[0][:30], *(f"s{i}" for i in range(9)), last] for last in "xy"
    ]
    return [" ".join(words) for words in (*cluster, neighbor, *isolated_pair)]
