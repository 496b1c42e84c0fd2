"""Synthetic corpora and pure Python reference implementations of the corpus operators."""

import random
import re
from itertools import combinations

from pyspark.sql.functions import lit

from tests.support import make_df

DOCUMENTS_SCHEMA = "doc_id bigint, text string"

# Column names the operators use internally, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = (
    "id",
    "version",
    "size",
    "count",
    "end",
    "day",
    "weight",
    "_range",
    "_salt",
    "a.b",
)


def documents(spark, rows, schema=DOCUMENTS_SCHEMA):
    """Build a three-partition DataFrame from `rows`, with extra columns to test name collisions."""
    extra_columns = [lit("extra").alias(name) for name in CONFLICTING_COLUMN_NAMES]
    return make_df(spark, schema, rows).repartition(3).select("*", *extra_columns)


def generate_words(seed, length):
    """Generate synthetic words. Different seeds are very unlikely to share a word sequence."""
    rng = random.Random(seed)
    syllables = ["ka", "lo", "mi", "ren", "tu", "sa", "vo", "nel", "di", "pra"]
    return ["".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(length)]


def sentence(seed, length):
    return " ".join(generate_words(seed, length))


def replace_random_words(words, num_edits, rng):
    """Join `words` into a string, replacing `num_edits` of them at random."""
    edited_words = list(words)
    for index in rng.sample(range(len(words)), num_edits):
        edited_words[index] = rng.choice(["x", "y", "z"])
    return " ".join(edited_words)


def spaced_words(text):
    return re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())


def shingle_set(words, size):
    starts = range(max(len(words) - size + 1, min(len(words), 1)))
    return {tuple(words[start : start + size]) for start in starts}


def find_connected_components(items, is_linked):
    """Return {id: (degree, minimum id in its component)} by comparing all pairs."""
    neighbours = {key: set() for key in items}
    for left, right in combinations(items, 2):
        if is_linked(items[left], items[right]):
            neighbours[left].add(right)
            neighbours[right].add(left)
    component_ids = {}
    for start in sorted(items):
        stack = [start]
        while stack:
            if (key := stack.pop()) not in component_ids:
                component_ids[key] = start
                stack += neighbours[key]
    return {key: (len(neighbours[key]), component_ids[key]) for key in items}


def capture_physical_plans(action, spark):
    """Run `action` and return the physical plans of its queries as a single string."""
    marker = f"test-{random.random()}"
    spark.sparkContext.setJobDescription(marker)
    try:
        action()
    finally:
        spark.sparkContext.setJobDescription(None)
    spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
    jvm_executions = spark._jsparkSession.sharedState().statusStore().executionsList()
    executions = (jvm_executions.apply(index) for index in range(jvm_executions.size()))
    return "\n".join(
        e.physicalPlanDescription() for e in executions if e.description() == marker
    )
