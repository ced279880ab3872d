"""Test model quality with held-out data or independent metrics, and cover edge-case input."""

import math
from collections import Counter, defaultdict

import pytest

from pagelake.analytics.search import weighted_terms
from pagelake.learning.electives import recommend_electives
from pagelake.learning.levels import predict_course_level, predict_levels
from pagelake.learning.selectors import recover_course_details, relearn_selectors
from pagelake.learning.topics import course_topics, topics_of_courses
from pagelake.sources.tables import read_table
from tests.support import pages
from tests.support.metrics import measured
from tests.support.pages import BASE
from tests.support.plain_catalog import extract_faculty
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    read_rows,
    stored_course,
    write_tables,
)


def test_level_accuracy_on_held_out_courses(spark, large_sample_dir):
    held_out = (
        predict_course_level(spark, large_sample_dir).filter("split = 'test'").collect()
    )
    assert sum(row.predicted_level == row.code_level for row in held_out) > 0.8 * len(
        held_out
    )


def test_level_model_is_fitted_on_training_split_only(spark, tmp_path):
    texts = {1: "sums", 2: "proofs", 3: "research"}
    training = [
        (f"F23L{level}W{n:02}1", texts[level]) for level in texts for n in range(8)
    ]
    mislabelled = [(f"F23L3W{n:02}5", "sums") for n in range(40)]
    unlabelled = [("OLD1", "Proofs!"), ("f23l1w001", "research"), ("", "")]
    courses = [
        stored_course(code, content=text)
        for code, text in training + mislabelled + unlabelled
    ]
    rows = predict_course_level(
        spark, write_tables(tmp_path, stored_courses=courses)
    ).collect()

    predicted = {row.course_url.rpartition("/")[2]: row[1:] for row in rows}
    assert len(rows) == len(courses)
    assert predicted["F23L2W001"] == ("train", 2, 2)
    assert predicted["F23L3W005"] == ("test", 3, 1)
    assert predicted["OLD1"] == ("unlabelled", None, 2)
    assert predicted["f23l1w001"] == ("unlabelled", None, 3)
    assert predicted[""][2] in texts


def test_level_model_uses_all_informative_terms_in_large_vocabulary(spark):
    """Each of 60,000 synthetic terms is the entire text of six courses at the same level."""
    courses_df = spark.range(360_000).selectExpr(
        "id AS row_id",
        "1 AS run_id",
        "string(id) AS course_url",
        "concat('F23L', id % 3 + 1, 'W001') AS course_code",
        "'' AS course_competence",
        "concat('word', translate(string(id % 60000), '0123456789', 'abcdefghij')) course_content",
    )
    assert predict_levels(courses_df).filter("predicted_level != code_level").isEmpty()


def test_level_is_predicted_with_empty_training_set(spark, tmp_path):
    data_dir = write_tables(
        tmp_path, stored_courses=[stored_course("OLD1", content="sums")]
    )
    assert predict_course_level(spark, data_dir).first().predicted_level in (1, 2, 3)


def total_cosine(vectors):
    """Return the cosine similarity sum and pair count over ordered pairs, excluding self-pairs."""
    total = Counter()
    for vector in vectors:
        norm = math.hypot(*vector.values())
        total.update({term: weight / norm for term, weight in vector.items()})
    return math.hypot(*total.values()) ** 2 - len(vectors), len(vectors) * (
        len(vectors) - 1
    )


@pytest.mark.parametrize("size", ["sample", "large_sample"])
def test_topics_are_balanced_and_coherent(spark, request, size):
    data_dir = request.getfixturevalue(f"{size}_dir")
    vectors = defaultdict(dict)
    for row in (
        weighted_terms(read_table(spark, data_dir, "stored_courses"))
        .toArrow()
        .to_pylist()
    ):
        vectors[row["course_url"]][row["term"]] = row["weight"]
    topics = defaultdict(list)
    for url, term_count, topic in course_topics(spark, data_dir).collect():
        assert term_count == len(vectors[url])
        topics[topic].append(vectors[url])

    assert set(topics) <= set(range(12))
    assert max(map(len, topics.values())) < len(vectors) / 2
    intra_sum, intra_pairs = map(
        sum, zip(*map(total_cosine, topics.values()), strict=True)
    )
    overall_sum, overall_pairs = total_cosine(vectors.values())
    assert intra_sum / intra_pairs > 2 * overall_sum / overall_pairs


@pytest.mark.parametrize(
    ("texts", "without_topic"),
    [
        (["the", "the the", "the cat", "cat, the", "the dog"], {0, 1}),
        (["", "the", "the cat", "cat, the"], {0}),
        (["alone"], {0}),
    ],
)
def test_topic_assignment_requires_an_informative_term(
    spark, tmp_path, texts, without_topic
):
    courses = [stored_course(str(n), content=text) for n, text in enumerate(texts)]
    rows = course_topics(
        spark, write_tables(tmp_path, stored_courses=courses)
    ).collect()
    topics = {int(row.course_url[-1]): row.topic for row in rows}
    assert len(rows) == len(texts)
    assert {n for n, topic in topics.items() if topic is None} == without_topic
    assert topics.get(2) == topics.get(3)


def test_broadcast_and_joined_models_give_the_same_topics(spark, tmp_path, data_dir):
    courses_df = read_table(spark, data_dir, "stored_courses")
    with measured(spark, tmp_path) as broadcast_metrics:
        broadcast_rows = topics_of_courses(courses_df, topics=5).collect()
    with measured(spark, tmp_path) as join_metrics:
        join_rows = topics_of_courses(
            courses_df, topics=5, broadcast_bytes=-1
        ).collect()
    assert sorted(broadcast_rows) == sorted(join_rows)
    assert broadcast_metrics.total["rows_read"] <= join_metrics.total["rows_read"]


def measure_task_memory_growth(spark, tmp_path, job):
    """Return the increase in peak task memory, in bytes, from 6,000 to 600,000 postings."""

    def measure_peak_memory(num_terms):
        courses_df = spark.range(2000, numPartitions=1).selectExpr(
            "id AS row_id",
            "1 AS run_id",
            f"concat('{BASE}/f/subject/', id) AS course_url",
            *(f"'' AS course_{name}" for name in ("name_mk", "name_en", "competence")),
            f"array_join(sequence(id % 2 * 500 + 1, id % 2 * 500 + {num_terms}), ' ') course_content",
        )
        with measured(spark, tmp_path) as metrics:
            job(courses_df).write.format("noop").mode("append").save()
        return metrics.most_task_bytes

    return measure_peak_memory(300) - measure_peak_memory(3)


def test_indexing_does_not_buffer_postings_in_task_memory(spark, tmp_path, settings):
    settings({"spark.sql.shuffle.partitions": "1"})
    assert measure_task_memory_growth(spark, tmp_path, weighted_terms) < 16 * 2**20


def test_vector_aggregation_uses_bounded_task_memory(
    spark, tmp_path, settings, monkeypatch
):
    settings({"spark.sql.shuffle.partitions": "1"})
    monkeypatch.setattr("pagelake.learning.topics.POSTINGS_PER_TASK", 20_000)
    assert measure_task_memory_growth(spark, tmp_path, topics_of_courses) < 16 * 2**20


def split_listings(data_dir):
    """Return the candidate courses and the held-out elective for each program."""
    rows = sorted(
        read_rows(data_dir, "stored_curricula"), key=lambda row: row["run_id"]
    )
    latest_run = {row["study_program_url"]: row["run_id"] for row in rows}
    courses = defaultdict(set)
    electives = defaultdict(set)
    faculty_courses = defaultdict(set)
    for row in rows:
        program = row["study_program_url"]
        course = row["course_url"]
        if row["run_id"] == latest_run[program] and extract_faculty(
            program
        ) == extract_faculty(course):
            courses[program].add(course)
            if row["course_type"] == "ELECTIVE":
                electives[program].add(course)
    held_out = {
        p: sorted(urls)[len(courses[p]) % len(urls)] for p, urls in electives.items()
    }
    for program, urls in courses.items():
        urls.discard(held_out.get(program))
        faculty_courses[extract_faculty(program)] |= urls
    return {
        p: faculty_courses[extract_faculty(p)] - urls for p, urls in courses.items()
    }, held_out


@pytest.mark.parametrize(
    ("size", "least_lift"), [("awkward", 0), ("large_sample", 1.25)]
)
def test_recommendations_are_valid_and_beat_random_baseline(
    spark, request, size, least_lift
):
    data_dir = request.getfixturevalue(f"{size}_dir")
    candidates, held_out = split_listings(data_dir)
    rows = recommend_electives(spark, data_dir).collect()

    expected_ranks = [
        (p, n + 1) for p, urls in candidates.items() for n in range(min(3, len(urls)))
    ]
    assert_same_rows([row[:2] for row in rows], expected_ranks)
    assert len({(row.study_program_url, row.course_url) for row in rows}) == len(rows)
    for program, _, course, is_hidden in rows:
        assert course in candidates[program]
        assert is_hidden == (course == held_out.get(program))
    eligible_programs = [
        program for program, url in held_out.items() if url in candidates[program]
    ]
    baseline_hits = sum(
        min(1, 3 / len(candidates[program])) for program in eligible_programs
    )
    assert sum(row.is_hidden for row in rows) >= least_lift * baseline_hits


def test_program_similarity_outweighs_course_popularity(spark, tmp_path):
    curricula = {"new": range(9), **{f"twin{n}": range(10) for n in range(5)}}
    curricula |= {f"other{n}": range(20, 30) for n in range(8)}
    listings = [
        {
            "run_id": 1,
            "study_program_url": f"{BASE}/f/{name}",
            "course_url": f"{BASE}/f/{course}",
        }
        for name, courses in curricula.items()
        for course in courses
    ]
    data_dir = write_tables(tmp_path, stored_curricula=listings)
    top_ranked_df = recommend_electives(spark, data_dir, choices=1, hold_out=False)
    assert (
        top_ranked_df.filter("study_program_url LIKE '%new'").first().course_url
        == f"{BASE}/f/9"
    )


@pytest.mark.parametrize("hold_out", [True, False])
def test_listings_and_candidates_are_never_broadcast(spark, tmp_path, hold_out):
    num_programs = 20
    listings = [
        {
            "run_id": 1,
            "study_program_url": f"{BASE}/f/program{program}",
            "course_url": f"{BASE}/f/{program + n}",
            "course_type": "ELECTIVE",
        }
        for program in range(num_programs)
        for n in range(15)
    ]
    data_dir = write_tables(tmp_path, stored_curricula=listings)
    with measured(spark, tmp_path) as metrics:
        rows = recommend_electives(spark, data_dir, hold_out=hold_out).collect()
    assert len(rows) == 3 * num_programs
    assert metrics.most_rows_broadcast <= num_programs


@pytest.fixture(scope="module")
def changed_layouts_dir(tmp_path_factory):
    """Write three layouts of three pages each. Each layout's last page has no training row."""
    layouts = {
        "same": {},
        "shifted": {"extra_row": True},
        "restyled": {"classes": "grid"},
    }
    fetches = [(0, f"{BASE}/no-table", timestamp_at(), 200, "<p>Moved")]
    stored_courses = []
    for layout, options in layouts.items():
        for n in range(3):
            name = f"{layout}{n}"
            course = stored_course(
                name, name_en=f"{name} en", content=f"{name} content"
            )
            html = pages.course_page(
                f"F23L1W001 {name} en", content=f"{name} content", **options
            )
            fetches.append(
                (len(fetches), course["course_url"], timestamp_at(), 200, html)
            )
            stored_courses += [course] if n < 2 else []
    # One page of the unchanged layout has its English name outside the usual element.
    stored_courses.append(stored_course("odd", name_en="Algebra"))
    html = pages.course_page().replace("<span>Algebra</span>", "Algebra")
    fetches.append(
        (len(fetches), stored_courses[-1]["course_url"], timestamp_at(), 200, html)
    )
    data_dir = tmp_path_factory.mktemp("layouts")
    return write_tables(data_dir, course_pages=fetches, stored_courses=stored_courses)


def test_selectors_are_relearned_only_where_they_no_longer_match(
    spark, changed_layouts_dir
):
    changes_df = relearn_selectors(spark, changed_layouts_dir).filter("needs_change")
    default_selector = "table.table.table-bordered.table-sm.table-striped"
    assert_same_rows(
        changes_df.select("table_selector", "learned_selector"),
        [
            (default_selector, "tr:nth-child(11)>td:nth-child(2)>p:nth-child(3)"),
            ("table.grid", "tr:nth-child(10)>td:nth-child(2)>p:nth-child(3)"),
            (
                "table.grid",
                "tr:nth-child(1)>td:nth-child(3)>p:nth-child(2)>span:nth-child(1)",
            ),
        ],
    )
    counts_df = changes_df.select(
        "pages", "examples", "current_matches", "learned_matches"
    )
    assert_same_rows(counts_df, [(3, 2, 0, 2)] * 3)


def test_relearned_selectors_generalize_to_unseen_pages(spark, changed_layouts_dir):
    unseen_df = recover_course_details(spark, changed_layouts_dir).filter(
        "course_url LIKE '%2'"
    )
    expected = [
        (text, 2, 2)
        for text in ("shifted2 content", "restyled2 content", "restyled2 en")
    ]
    assert_same_rows(unseen_df.select("text", "learned_matches", "examples"), expected)


def test_recovery_shuffles_few_rows_beyond_affected_pages(
    spark, sample_dir, settings, tmp_path
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    recovered_df = recover_course_details(spark, sample_dir)
    with measured(spark, tmp_path) as metrics:
        rows = recovered_df.collect()
    # Each affected page adds three shuffle rows: the page, its key and a word of the filter.
    required_rows = 3 * len({row.course_url for row in rows}) + len(rows)
    fetch_count = len(read_rows(sample_dir, "course_pages"))
    assert 0 < metrics.total["rows_shuffled"] < required_rows + 0.03 * fetch_count


def test_selector_change_below_min_matches_is_not_applied(spark, changed_layouts_dir):
    assert recover_course_details(spark, changed_layouts_dir, min_matches=3).isEmpty()


@pytest.mark.parametrize(
    "job",
    [
        predict_course_level,
        course_topics,
        recommend_electives,
        relearn_selectors,
        recover_course_details,
    ],
)
def test_empty_catalogue_returns_no_rows(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()
