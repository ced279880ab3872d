from itertools import combinations

from pagelake.analytics.professors import co_teaching_pairs, professor_directory
from tests.support.tables import assert_same_rows, stored_course, write_tables

# These names are fictional test data.
PROFESSOR_LISTS = [
    "проф. д-р Ана Пример,\xa0Бојан  Проба",
    "ДОЦ. АНА ПРИМЕР, Ана Пример",
    "Бојан ПробаАна Примерд-р Вера МекТест",
    "БОЈАН ПРОБААна Пример",
    " , проф.",
    "",
    None,
]


def test_name_variants_are_merged_and_concatenated_names_are_split(spark, tmp_path):
    courses = [
        stored_course(str(n), professors=text) for n, text in enumerate(PROFESSOR_LISTS)
    ]
    assert_same_rows(
        professor_directory(spark, write_tables(tmp_path, stored_courses=courses)),
        [
            ("ана пример", "Ана Пример", ["доц.", "проф."], 4),
            ("бојан проба", "Бојан Проба", [], 3),
            ("вера мектест", "Вера МекТест", ["д-р"], 1),
        ],
    )


def test_every_sample_name_is_parsed_as_two_words(spark, large_sample_dir):
    professors = professor_directory(spark, large_sample_dir).collect()
    assert {len(row.name.split(" ")) for row in professors} == {2}


def test_long_professor_list_yields_each_pair_once(spark, tmp_path):
    names = [f"{number:03}" for number in range(129)]
    courses = [
        stored_course(code, professors=",".join(reversed(names))) for code in "ab"
    ]
    pairs_df = co_teaching_pairs(spark, write_tables(tmp_path, stored_courses=courses))
    assert_same_rows(pairs_df, [(*pair, 2, 2, 2) for pair in combinations(names, 2)])
