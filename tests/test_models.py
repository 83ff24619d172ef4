"""Test the models on held-out projects, on edge-case rows, and after refitting or reloading."""

import math
import random
import statistics
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.ml.clustering import LDA
from pyspark.ml.linalg import SparseVector
from pyspark.ml.regression import LinearRegression

from effortbook.models import dirichlet, features
from effortbook.models.durations import fit_effort, predict_seconds
from effortbook.models.profiles import work_profiles
from effortbook.models.tasks import fit_tasks, suggest_tasks
from effortbook.models.topics import find_topics, project_terms
from effortbook.queries import learning
from effortbook.queries.defaults import TRAINING_CUTOFF
from effortbook.queries.plain_sql import render_plain_sql
from effortbook.sources.models import load_model
from effortbook.sources.tables import read_published_table, read_table
from tests.support import (
    assert_same_rows,
    make_issue,
    make_note,
    read_rows,
    collect_rows,
    run_sql,
    settings,
    table,
    write_tables,
)


def key(row):
    return row["project_id"], row["iid"]


def mean_absolute_log_error(pairs):
    return statistics.mean(
        abs(math.log(predicted / actual)) for predicted, actual in pairs
    )


def write_with_newer_issues_changed(source_dir, output_dir, get_overrides):
    issues = [
        row | get_overrides(row) if row["created_at"] >= TRAINING_CUTOFF else row
        for row in read_rows(source_dir, "issues")
    ]
    return write_tables(output_dir, issues=issues)


def test_effort_prediction(spark, sample_data, hostile_data, tmp_path):
    issues = read_rows(sample_data, "issues")
    time_spent = {
        key(row): (row["time_stats"] or {}).get("total_time_spent") or 0
        for row in issues
    }
    completed = [
        key(row)
        for row in issues
        if row["state"] == "closed" and time_spent[key(row)] > 0
    ]
    result = learning.effort_prediction(spark, sample_data, output=str(tmp_path))
    predicted = {key(row): row.predicted_s for row in result.collect()}
    assert predicted.keys() == {
        key(row) for row in issues if row["created_at"] >= TRAINING_CUTOFF
    }

    median = statistics.median(
        time_spent[project] for project in completed if project not in predicted
    )
    held_out = [project for project in completed if project in predicted]
    assert len(held_out) >= 100
    error = mean_absolute_log_error(
        (predicted[project], time_spent[project]) for project in held_out
    )
    assert error <= 0.85 * mean_absolute_log_error(
        (median, time_spent[project]) for project in held_out
    )

    def override_outcome(row):
        time_stats = (row["time_stats"] or {}) | {"total_time_spent": 1}
        return {
            "time_stats": time_stats,
            "labels": [*(row["labels"] or []), "Status::6-Done"],
        }

    modified_dir = write_with_newer_issues_changed(
        sample_data, tmp_path / "changed", override_outcome
    )
    assert {
        key(row): row.predicted_s
        for row in learning.effort_prediction(spark, modified_dir).collect()
    } == predicted

    all_issues = read_table(spark, sample_data, "issues").unionByName(
        read_table(spark, hostile_data, "issues")
    )
    saved_model = load_model(spark, f"{tmp_path}/effort_model")
    scored = {
        key(row): row.guess
        for row in predict_seconds(saved_model, all_issues, "guess").collect()
    }
    assert predicted.items() <= scored.items()
    assert all(0 < seconds < math.inf for seconds in scored.values())

    rescored = learning.effort_prediction(
        spark, hostile_data, output=str(tmp_path), refit=False
    ).collect()
    assert rescored and all(row.predicted_s == scored[key(row)] for row in rescored)


def test_regression_converges(spark, sample_data):
    losses = (
        fit_effort(read_table(spark, sample_data, "issues"))
        .stages[-1]
        .summary.objectiveHistory
    )
    assert losses[-1] == pytest.approx(losses[-4], rel=1e-6)


def test_regression_tasks_do_not_serialize_hash_bucket_names(spark, monkeypatch):
    serialized_sizes = []
    original_fit = LinearRegression.fit

    def record_size_and_fit(estimator, df):
        serialized_sizes.append(
            len(
                spark._jvm.org.apache.commons.lang3.SerializationUtils.serialize(
                    df._jdf.rdd()
                )
            )
        )
        return original_fit(estimator, df)

    monkeypatch.setattr(LinearRegression, "fit", record_size_and_fit)
    fit_effort(
        table(
            spark,
            "issues",
            [
                make_issue(n, state="closed", estimate=60 * n, spent=90 * n)
                for n in range(1, 9)
            ],
        )
    )
    assert max(serialized_sizes) < 100_000


def test_savings_estimation(spark, sample_data, hostile_data, tmp_path):
    closed_projects_sql = f"""SELECT project_id, iid, timesaved, year(created_at) >= 2024
        FROM ({render_plain_sql("kpi_totals")}) JOIN issues USING (project_id, iid) WHERE state = 'closed'"""
    _, projects = run_sql(sample_data, closed_projects_sql)
    estimated = learning.savings_estimation(
        spark, sample_data, output=str(tmp_path)
    ).collect()
    assert_same_rows(
        [row[:3] for row in estimated],
        [row[:3] for row in projects if row[2] is None or row[3]],
    )

    median = statistics.median(
        saved for _, _, saved, is_new in projects if not is_new and (saved or 0) > 0
    )
    held_out = [
        (row.estimated_s, row.reported_s)
        for row in estimated
        if (row.reported_s or 0) > 0
    ]
    assert len(held_out) >= 100
    assert mean_absolute_log_error(held_out) <= 0.8 * mean_absolute_log_error(
        (median, saved) for _, saved in held_out
    )

    model = load_model(spark, f"{tmp_path}/savings_model")
    edge_case_predictions = predict_seconds(
        model, read_table(spark, hostile_data, "issues"), "guess"
    )
    assert all(0 < row.guess < math.inf for row in edge_case_predictions.collect())


def test_task_label_suggestion(spark, sample_data, hostile_data, tmp_path):
    tasks = defaultdict(set)
    for *project, task in run_sql(
        sample_data, f"FROM ({render_plain_sql('tasks_table')}) WHERE task <> ''"
    )[1]:
        tasks[tuple(project)].add(task)
    issues = read_rows(sample_data, "issues")
    training_keys = {
        key(row)
        for row in issues
        if row["created_at"] < TRAINING_CUTOFF and tasks[key(row)]
    }
    suggested = learning.task_label_suggestion(
        spark, sample_data, output=str(tmp_path)
    ).collect()
    assert sorted(map(key, suggested)) == sorted(set(map(key, issues)) - training_keys)

    label_counts = Counter(task for project in training_keys for task in tasks[project])
    assert all(
        row.suggested_task in label_counts and 0 <= row.confidence <= 1
        for row in suggested
    )
    assert all(row.has_tasks == bool(tasks[key(row)]) for row in suggested)
    held_out = [
        (row.suggested_task, tasks[key(row)]) for row in suggested if row.has_tasks
    ]
    most_common_label = label_counts.most_common(1)[0][0]
    assert len(held_out) >= 100
    assert (
        statistics.mean(
            (task in true_labels) - (most_common_label in true_labels)
            for task, true_labels in held_out
        )
        >= 0.15
    )

    modified_dir = write_with_newer_issues_changed(
        sample_data, tmp_path / "changed", lambda row: {"labels": ["Task:Other"]}
    )
    refit_suggestions = collect_rows(
        learning.task_label_suggestion(spark, modified_dir), "* EXCEPT (has_tasks)"
    )
    assert sorted(refit_suggestions) == sorted(
        (*key(row), row.suggested_task, row.confidence) for row in suggested
    )

    edge_case_suggestions = suggest_tasks(
        load_model(spark, f"{tmp_path}/task_model"),
        read_table(spark, hostile_data, "issues"),
    )
    assert {
        row.suggested_task for row in edge_case_suggestions.collect()
    } <= label_counts.keys()


def test_models_fall_back_and_warn_without_training_data(spark, tmp_path, caplog):
    issues = [
        make_issue(1, "2024-06-01", title=""),
        make_issue(2, "2024-06-01", estimate=7200, spent=60, state="closed"),
    ]
    source = write_tables(
        tmp_path,
        issues=issues,
        notes=[make_note(1, 2, "2024-06-02", "added 1d of time spent")],
    )
    assert sorted(
        collect_rows(learning.effort_prediction(spark, source), "iid", "predicted_s")
    ) == [(1, 28_800), (2, 7200)]
    assert collect_rows(
        learning.savings_estimation(spark, source), "iid", "estimated_s"
    ) == [(2, 60)]
    for refit in (True, False):
        suggested = learning.task_label_suggestion(
            spark, source, output=f"{tmp_path}/out", refit=refit
        )
        assert (
            collect_rows(suggested, "suggested_task", "confidence") == [(None, 0)] * 2
        )
    assert caplog.text.count("to learn from") == 3
    assert collect_rows(learning.project_topics(spark, source)) == [(None, None, 2, 1)]


@pytest.mark.parametrize("tables", ["sample_data", "hostile_data"])
def test_staff_work_profiles(spark, request, tmp_path, tables):
    folder = request.getfixturevalue(tables)
    time_per_task_sql = f"""SELECT spender, task, sum(timespent_s / parts) FROM ({render_plain_sql("timespent_table")}) JOIN (
            SELECT *, count(*) OVER (PARTITION BY project_id, iid) AS parts
            FROM (SELECT DISTINCT * FROM ({render_plain_sql("tasks_table")}))
        ) USING (project_id, iid) WHERE spender IS NOT NULL AND timespent_s > 0 GROUP BY ALL"""
    time_spent = {
        (author, task): seconds
        for author, task, seconds in run_sql(folder, time_per_task_sql)[1]
    }
    people = sorted(
        learning.staff_work_profiles(spark, folder, output=str(tmp_path)).collect()
    )
    assert [row.author for row in people] == sorted(
        {author for author, _ in time_spent}
    )

    tasks = sorted({task for _, task in time_spent})
    seconds = np.array(
        [[time_spent.get((row.author, task), 0) for task in tasks] for row in people]
    )
    assert [row.total_s for row in people] == pytest.approx(seconds.sum(axis=1))
    profiles = seconds / seconds.sum(axis=1, keepdims=True)
    clusters = np.array([row.cluster for row in people])
    centroids = np.array(
        [
            profiles[clusters == cluster_id].mean(axis=0)
            for cluster_id in range(len(set(clusters)))
        ]
    )
    distances = np.linalg.norm(profiles[:, None] - centroids, axis=2)
    assigned_distances = distances[np.arange(len(people)), clusters]
    assert len(centroids) <= 6
    assert [row.distance for row in people] == pytest.approx(
        assigned_distances, abs=1e-7
    )
    assert (assigned_distances**2).sum() <= 0.7 * (
        (profiles - profiles.mean(axis=0)) ** 2
    ).sum()
    assert (assigned_distances <= distances.min(axis=1) + 1e-9).mean() >= 0.95
    for cluster, task, share in collect_rows(
        read_published_table(spark, f"{tmp_path}/work_profiles/cluster_means")
    ):
        assert share == pytest.approx(centroids[cluster, tasks.index(task)])
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        assert_same_rows(
            collect_rows(learning.staff_work_profiles(spark, folder)),
            list(map(tuple, people)),
        )


def test_topics_recover_synthetic_themes_and_preserve_total_time(spark):
    # Synthetic comments, each sampling its words from a single theme.
    stems = ("scan", "plot", "fit", "pack", "tune", "map")
    suffixes = ("ing", "er", "ed", "able", "ment")
    themes = [[stem + suffix for suffix in suffixes] for stem in stems]
    rng = random.Random(11)
    issues = [make_issue(n, title="") for n in range(240)] + [make_issue(999, title="")]
    notes = [
        make_note(n, n % 240, "2024-01-01", " ".join(rng.sample(themes[n % 6], 3)))
        for n in range(960)
    ]
    notes += [
        make_note(5000 + n, row["iid"], "2024-01-01", "added 1d of time spent")
        for n, row in enumerate(issues)
    ]
    result = find_topics(
        table(spark, "issues", issues),
        table(spark, "notes", notes + notes[:99]),
        topics=12,
    )

    theme_counts_by_topic = defaultdict(Counter)
    for iid, topic in collect_rows(
        result.project_themes.where("is_main AND iid < 240"), "iid", "topic"
    ):
        theme_counts_by_topic[topic][iid % 6] += 1
    assert (
        sum(max(counts.values()) for counts in theme_counts_by_topic.values())
        >= 0.8 * 240
    )
    summary = {row.topic: row for row in result.themes.collect()}
    assert sum(row.days for row in summary.values()) == pytest.approx(241)
    assert sum(row.project_count for row in summary.values()) == 241
    assert (summary[None].project_count, summary[None].days) == (1, 1)


def test_project_topics(spark, sample_data):
    themes = learning.project_topics(spark, sample_data).collect()
    _, [(days,)] = run_sql(
        sample_data,
        f"SELECT sum(timespent_s) / 28800 FROM ({render_plain_sql('timespent_table')})",
    )
    assert sum(row.days for row in themes) == pytest.approx(days)
    assert len({row.top_terms for row in themes if row.topic is not None}) == 10


def test_topic_fitting_avoids_per_document_lda(spark, monkeypatch):
    monkeypatch.setattr(
        LDA,
        "fit",
        lambda *_: pytest.fail("Spark ML's LDA takes one document at a time."),
    )
    issues = [
        make_issue(n, title=f"{encode_as_word(n % 10)} {encode_as_word(10 + n % 5)}")
        for n in range(40)
    ]
    orphan_notes = [make_note(n, 99 + n, "2024-01-01", "stray") for n in range(3)]
    themes = find_topics(
        table(spark, "issues", issues), table(spark, "notes", orphan_notes), topics=3
    ).themes.collect()
    assert sum(row.project_count for row in themes) == 40
    assert len(themes) == 3 and not any("stray" in row.top_terms for row in themes)


@pytest.mark.parametrize("documents", [1, 150])
def test_blockwise_lda_matches_spark_ml(spark, monkeypatch, documents):
    monkeypatch.setattr(dirichlet, "_WORDS_AT_A_TIME", 200)
    monkeypatch.setattr(dirichlet, "_BLOCK_NUMBERS", 400)
    rng, rows = random.Random(5), []
    for n in range(documents):
        term_indices = sorted(rng.sample(range(120), rng.choice([1, 3, 4, 9, 20, 120])))
        counts = [float(rng.randint(1, 4)) for _ in term_indices]
        rows.append((n, term_indices, counts, SparseVector(120, term_indices, counts)))
    corpus = (
        spark.createDataFrame(rows, ["n", "axes", "counts", "features"])
        .coalesce(3)
        .localCheckpoint()
    )
    reference_model = LDA(
        k=4, seed=7, maxIter=6, subsamplingRate=1.0, learningOffset=1.0
    ).fit(corpus)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        model = dirichlet.fit_topics(corpus, axes=120, topics=4, passes=6, seed=7)
        weights = dict(
            collect_rows(dirichlet.topic_weights(corpus.drop("features"), model))
        )
    assert model.words == pytest.approx(reference_model.topicsMatrix().toArray().T)
    assert model.prior == pytest.approx(
        reference_model.estimatedDocConcentration().toArray()
    )
    assert len(weights) == documents
    for row in reference_model.transform(corpus).collect():
        assert weights[row.n] == pytest.approx(list(row.topicDistribution))


def encode_as_word(number):
    return "word" + "".join(chr(ord("a") + int(digit)) for digit in str(number))


def test_rare_task_specialists_get_separate_clusters(spark):
    issues = [make_issue(0, labels=[f"Task:common{n}" for n in range(294)])]
    issues += [make_issue(n + 1, labels=[f"Task:rare{n}"]) for n in range(6)]
    notes = [
        make_note(n, 0, "2024-01-01", "added 1h of time spent", str(n))
        for n in range(60)
    ]
    notes += [
        make_note(100 + n, 1 + n % 6, "2024-01-01", "added 1w of time spent", str(n))
        for n in range(60)
    ]
    people = work_profiles(
        table(spark, "issues", issues), table(spark, "notes", notes)
    ).people
    groups = set(collect_rows(people, "int(author) % 6", "cluster"))
    assert len(groups) == len({cluster for _, cluster in groups}) == 6
    identical_profiles = work_profiles(
        table(spark, "issues", issues), table(spark, "notes", notes[:60])
    ).people
    assert set(collect_rows(identical_profiles, "cluster")) == {(0,)}


def test_rarest_of_many_tasks_can_be_suggested(spark, monkeypatch):
    issues = [
        make_issue(n, title=encode_as_word(n % 1_200), labels=[f"Task:{n % 1_200}"])
        for n in range(2_399)
    ]
    suggested = suggest_tasks(
        fit_tasks(table(spark, "issues", issues)),
        table(spark, "issues", issues[1_199:1_200]),
    )
    assert collect_rows(suggested, "suggested_task") == [("1199",)]
    monkeypatch.setattr(features, "MAX_MODEL_CELLS", 1_000_000)
    with pytest.raises(ValueError, match="1,200 tasks"):
        fit_tasks(table(spark, "issues", issues))


def test_rare_label_affects_prediction_despite_many_common_terms(spark):
    def make_closed_issue(n, **fields):
        return make_issue(
            n,
            state="closed",
            title=" ".join(encode_as_word((n * 20 + k) % 700) for k in range(20)),
            **fields,
        )

    issues = [make_closed_issue(n, spent=3600) for n in range(700)]
    issues += [
        make_closed_issue(700 + n, spent=360_000, labels=["Funding::Rare"])
        for n in range(10)
    ]
    test_df = table(
        spark, "issues", [make_issue(1), make_issue(2, labels=["Funding::Rare"])]
    )
    predictions = dict(
        collect_rows(
            predict_seconds(
                fit_effort(table(spark, "issues", issues)), test_df, "guess"
            ),
            "iid",
            "guess",
        )
    )
    assert predictions[2] > 3 * predictions[1]


def test_topic_terms_exclude_only_system_messages_and_command_lines(spark):
    user_comments = [
        "Added GPU kernels",
        "Ported microscopy\n/timesaved 2w\npublications: 2",
        "Changed solver",
    ]
    excluded_messages = [
        "added 1d of time spent",
        "Closed",
        "assigned to @ann",
        "mentioned in issue #4",
        "/contacts x",
    ]
    notes = table(
        spark,
        "notes",
        [
            make_note(n, 1, "2024-01-01", body)
            for n, body in enumerate(user_comments + excluded_messages)
        ],
    )
    terms = collect_rows(
        project_terms(table(spark, "issues", [make_issue(1, title="")]), notes), "term"
    )
    assert {term for (term,) in terms} == {
        "added",
        "gpu",
        "kernels",
        "ported",
        "microscopy",
        "changed",
        "solver",
    }
