"""Topic modeling of project text using latent Dirichlet allocation (LDA)."""

from typing import NamedTuple

import numpy as np
from pyspark.ml.feature import StopWordsRemover
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr
from pyspark.sql.types import ArrayType

from effortbook.conventions import WORK_DAY
from effortbook.functions.commands import KPI_COMMANDS, get_commands_by_name
from effortbook.functions.messages import is_system_message
from effortbook.functions.sql import exprs, is_one_of, literal
from effortbook.models.dirichlet import fit_topics, topic_weights
from effortbook.models.features import training_partitions, with_feature_indices, words
from effortbook.operators.commands import extract_unfiltered_commands
from effortbook.operators.joins import lookup, semi_join, union_by_name
from effortbook.operators.notes import deduplicate_notes
from effortbook.operators.resets import with_net_time
from effortbook.schemas import DOUBLE, INT, ISSUE_KEY, LONG, STRING, struct_type
from effortbook.sources.tables import empty_table
from effortbook.workspace import materialize, write_through

# Maximum number of feature indices. Beyond this, terms share indices, as in feature hashing.
_MAX_VOCAB_SIZE = 2**18
_NUM_TOP_TERMS = 10

# Terms that occur in more than this fraction of projects are too common to be informative.
_MAX_DOC_FREQUENCY = 0.2

# Number of training passes over the corpus.
_PASSES = 30

# Matches a line that starts with a slash command, or with a KPI tag followed by a number.
_COMMAND_LINE_PATTERN = literal(
    rf"(?dim)^(?:/\w++(?!/)|(?:{'|'.join(kpi.pattern for kpi in KPI_COMMANDS)}):? *[0-9]).*"
)

_TOPIC_WEIGHTS_SCHEMA = struct_type(
    project_id=LONG, iid=LONG, weights=ArrayType(DOUBLE)
)
_TOPIC_TERMS_SCHEMA = struct_type(topic=INT, top_terms=STRING)


class Topics(NamedTuple):
    """Each topic's top terms and time spent, and each project's topic weights."""

    themes: DataFrame
    project_themes: DataFrame


def project_terms(issues: DataFrame, notes: DataFrame) -> DataFrame:
    """Count how many of each project's texts (title, summaries and comments) contain each term.

    System messages and command lines are excluded, since their boilerplate would form spurious topics. Text
    surrounding a command line is kept.
    """
    comments = notes.where(f"NOT {is_system_message('body')}")
    texts = union_by_name(
        issues.selectExpr(*ISSUE_KEY, "title AS text"),
        extract_unfiltered_commands(
            issues, notes, get_commands_by_name("summary")
        ).selectExpr(*ISSUE_KEY, "written AS text"),
        deduplicate_notes(
            comments,
            "note_id",
            *ISSUE_KEY,
            f"regexp_replace(body, {_COMMAND_LINE_PATTERN}, '') AS text",
        ),
    )
    matched_texts = semi_join(texts, issues.select(*ISSUE_KEY))
    terms = matched_texts.selectExpr(
        *ISSUE_KEY, f"explode(array_distinct({words('text')})) AS term"
    )
    filtered_terms = terms.where(
        f"NOT {is_one_of('term', StopWordsRemover.loadDefaultStopWords('english'))}"
    )
    return filtered_terms.groupBy(*ISSUE_KEY, "term").agg(expr("count(*) AS texts"))


def _fit(
    terms: DataFrame, num_projects: int, topics: int
) -> tuple[DataFrame, DataFrame]:
    """Fit an LDA model and return each project's topic `weights` and each topic's `top_terms`.

    Counts are log-scaled, so a project's bag of words stays small however many comments it has.
    """
    doc_freqs = (
        terms.groupBy("term")
        .count()
        .where(col("count").between(2, max(_MAX_DOC_FREQUENCY * num_projects, 2)))
    )
    vocabulary = write_through(
        with_feature_indices(doc_freqs, "term").withColumn(
            "axis", expr(f"axis % {_MAX_VOCAB_SIZE}")
        )
    )
    vocab_size = min(vocabulary.count(), _MAX_VOCAB_SIZE)
    if not vocab_size:
        return empty_table(terms.sparkSession, _TOPIC_WEIGHTS_SCHEMA), empty_table(
            terms.sparkSession, _TOPIC_TERMS_SCHEMA
        )
    corpus = materialize(
        lookup(terms, vocabulary, ["term"])
        .repartition(training_partitions(num_projects), *ISSUE_KEY)
        .groupBy(*ISSUE_KEY, "axis")
        .agg(expr("sum(1D + floor(log2(texts))) AS value"))
        .groupBy(*ISSUE_KEY)
        .agg(expr("sort_array(collect_list(struct(axis, value))) AS cells"))
        .sortWithinPartitions(*ISSUE_KEY)
        .selectExpr(*ISSUE_KEY, "cells.axis AS axes", "cells.value AS counts")
    )
    model = fit_topics(corpus, vocab_size, topics, _PASSES, seed=1)
    index_to_term = vocabulary.groupBy("axis").agg(
        expr("max_by(term, struct(count, term)) AS term")
    )
    top_indices = np.argsort(-model.words, kind="stable")[:, :_NUM_TOP_TERMS]
    rank_rows = [
        (topic, rank, int(term_id))
        for (topic, rank), term_id in np.ndenumerate(top_indices)
    ]
    term_ranks = terms.sparkSession.createDataFrame(
        rank_rows, struct_type(topic=INT, place=INT, axis=LONG)
    )
    top_terms = expr("listagg(term, ', ') WITHIN GROUP (ORDER BY place) AS top_terms")
    return topic_weights(corpus, model), index_to_term.join(term_ranks, "axis").groupBy(
        "topic"
    ).agg(top_terms)


def find_topics(issues: DataFrame, notes: DataFrame, topics: int = 10) -> Topics:
    """Fit the given number of `topics` and allocate each project's net time across them by topic weight.

    Projects with no in-vocabulary terms are grouped under a null topic.
    """
    project_weights, topic_terms = _fit(
        write_through(project_terms(issues, notes)), issues.count(), topics
    )
    project_topics = materialize(
        with_net_time(issues.select(*ISSUE_KEY), notes)
        .join(project_weights, ISSUE_KEY, "left")
        .selectExpr("*", "posexplode_outer(weights) AS (topic, weight)")
        .selectExpr(
            *ISSUE_KEY,
            "topic",
            "coalesce(weight, 1) AS weight",
            "topic <=> array_position(weights, array_max(weights)) - 1 AS is_main",
            f"net_s * coalesce(weight, 1) / {WORK_DAY} AS days",
        )
    )
    totals = project_topics.groupBy("topic").agg(
        *exprs("count_if(is_main) AS project_count", "sum(days) AS days")
    )
    topic_summary = lookup(totals, topic_terms, ["topic"], "left").selectExpr(
        "topic", "top_terms", "project_count", "days"
    )
    return Topics(topic_summary, project_topics)
