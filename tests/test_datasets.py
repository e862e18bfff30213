"""Tests for train/test splits, encoders, table shaping and the CSV extract pipeline."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from churnlake.operators import shaping, splits
from churnlake.operators.encoding import LabelEncoder, one_hot_encode, ordinal_code
from churnlake.plans import extracts
from churnlake.queries import AS_OF, datasets
from churnlake.queries.lakehouse_sql import LAYERS
from churnlake.sources.files import CSV_MULTI_LINE_SETTING, read_csv
from tests.helpers import (
    assert_matches_sql,
    data_dir,
    evaluate,
    records,
    table,
    collect_sorted_tuples,
)

HEADER = (
    "CustomerID,Age,Gender,Tenure,Usage Frequency,Support Calls,Payment Delay,Subscription Type,Contract Length,"
    "Total Spend,Last Interaction,Churn"
)


def allocate_by_largest_remainder(class_sizes, sample_size):
    total = sum(class_sizes.values())
    quotas = {label: sample_size * size // total for label, size in class_sizes.items()}
    by_remainder = sorted(
        class_sizes,
        key=lambda label: (-(sample_size * class_sizes[label] % total), label),
    )
    return Counter(quotas) + Counter(by_remainder[: sample_size - sum(quotas.values())])


@pytest.mark.parametrize(
    "sizes",
    [
        {0: 61, 1: 37, 2: 1, -1: 2},
        dict.fromkeys(range(43), 1),
        {0: 7, 1: 7, 2: 7},
        {0: 50, 1: 50},
        {5: 1},
        {},
    ],
    ids=[
        "rare classes",
        "one row each",
        "tied remainders",
        "no remainders",
        "one row",
        "no rows",
    ],
)
def test_stratified_split_allocates_holdout_by_largest_remainder(awkward_spark, sizes):
    df = table(
        awkward_spark, "id long, label long", list(enumerate(Counter(sizes).elements()))
    )
    split_rows = collect_sorted_tuples(splits.stratified_split(df, "id", "label"))
    assert [row[:2] for row in split_rows] == collect_sorted_tuples(df)
    holdout_counts = Counter(label for _, label, split in split_rows if split == "test")
    assert holdout_counts == allocate_by_largest_remainder(
        sizes, math.ceil(len(split_rows) / 5)
    )


def test_sample_split_depends_on_seed_but_not_order_or_partitioning(spark):
    def get_train_ids(df, seed=123):
        return {
            key
            for key, split in collect_sorted_tuples(
                splits.sample_split(df, "id", seed=seed)
            )
            if split == "train"
        }

    # Use enough rows that several fall in the random-value bucket containing the split cutoff.
    df = spark.range(100_003)
    train_ids = get_train_ids(df)
    assert len(train_ids) == 80_002
    assert sum(train_ids) / len(train_ids) == pytest.approx(50_000, rel=0.01)
    assert get_train_ids(df.orderBy(F.desc("id")).repartition(3)) == train_ids
    assert len(get_train_ids(df, seed=124) & train_ids) == pytest.approx(
        64_000, rel=0.01
    )


def test_split_fraction_is_treated_as_exact_decimal(spark):
    df = spark.range(100).withColumn("label", F.lit(None).cast("int"))
    assert (
        splits.stratified_split(df, "id", "label", test_size=0.07)
        .filter("split = 'test'")
        .count()
        == 7
    )


def test_both_customer_splits_cover_gold_exactly(spark, odd_dir):
    gold_sql = f"WITH {LAYERS} SELECT customer_id::VARCHAR AS customer_id, churn AS churned FROM gold"
    stratified_df = datasets.stratified_split(spark, odd_dir)
    sampled_df = datasets.split_feature_file(spark, odd_dir)
    for split_df in (stratified_df, sampled_df):
        assert_matches_sql(
            split_df.select("customer_id", "churned").toArrow(), gold_sql, odd_dir
        )
    label_splits = collect_sorted_tuples(stratified_df, "churned", "split")
    quotas = allocate_by_largest_remainder(
        Counter(label for label, _ in label_splits), math.ceil(len(label_splits) / 5)
    )
    assert Counter(label for label, split in label_splits if split == "test") == quotas
    assert sampled_df.filter("split = 'train'").count() == round(
        0.8 * len(label_splits)
    )


def test_model_matrix_encodes_known_categories_and_holds_out_15_percent(spark):
    sql = """SELECT * FROM (
        SELECT row_id, age, tenure, usage_frequency, support_calls, payment_delay,
            list_position(['Basic', 'Standard', 'Premium'], subscription_type) - 1 AS subscription_code,
            list_position(['Monthly', 'Quarterly', 'Annual'], contract_length) - 1 AS contract_code,
            total_spend, last_interaction, list_position(['Female', 'Male'], gender) - 1 AS gender_male,
            churn::BIGINT AS churn
        FROM customer_exports WHERE churn IN (0, 1)) WHERE isfinite(COLUMNS(*)::DOUBLE)"""
    matrix_df = datasets.build_model_matrix(spark, data_dir("sf0.01"))
    assert_matches_sql(matrix_df.drop("split").toArrow(), sql, data_dir("sf0.01"))
    assert matrix_df.filter("split = 'test'").count() == math.ceil(
        15 * matrix_df.count() / 100
    )


@pytest.mark.parametrize(
    "further_tiers", [0, 300], ids=["listed vocabulary", "vocabulary as a table"]
)
def test_label_encoder_round_trips_after_save_and_load(spark, tmp_path, further_tiers):
    tiers = [
        "Standard",
        "Basic",
        "Premium",
        None,
        "Basic",
        *(f"Tier {n}" for n in range(further_tiers)),
    ]
    LabelEncoder.fit(table(spark, "tier string", zip(tiers)), ["tier"]).save(
        str(tmp_path)
    )
    assert (tmp_path / "vocabulary").exists() == bool(further_tiers)
    encoder = LabelEncoder.load(spark, str(tmp_path))
    encoded_df = encoder.encode(
        table(spark, "tier string", [(None,), ("Standard",), ("Gold",)]),
        {"tier": "code"},
    )
    assert collect_sorted_tuples(encoded_df) == [
        (None, 1),
        ("Gold", None),
        ("Standard", 3),
    ]
    assert collect_sorted_tuples(
        encoder.decode(encoded_df.drop("tier"), {"tier": "code"})
    ) == [(None, None), (1, "None"), (3, "Standard")]


def test_ordinal_codes_follow_the_given_order(spark):
    levels = ["Basic", "Standard", "Premium"]
    assert evaluate(
        spark, ordinal_code("x", levels), [*levels, "basic", None], "string"
    ) == [0, 1, 2, None, None]


def test_one_hot_encode_builds_full_indicator_vector_per_row(spark):
    rows = [
        (1, "Female", "x", "same"),
        (2, "Male", "y", "same"),
        (3, "male", None, None),
        (4, None, "y", "same"),
    ]
    df = table(spark, "id long, gender string, kind string, constant string", rows)
    encoded_rows = (
        one_hot_encode(df, ["gender", "constant", "kind"]).orderBy("id").collect()
    )
    assert [row["indicators"].toArray().tolist() for row in encoded_rows] == [
        [0, 0, 0],
        [1, 0, 1],
        [0, 1, 0],
        [0, 0, 1],
    ]
    assert [tuple(indicator) for indicator in encoded_rows[1]["ones"]] == [
        (0, "gender_Male"),
        (2, "kind_y"),
    ]
    assert (
        collect_sorted_tuples(one_hot_encode(df, ["constant"]), "width", "ones")
        == [(0, [])] * 4
    )


def test_column_aliases_are_coalesced_in_priority_order(spark):
    df = table(
        spark,
        "a int, b int, c int, d string",
        [(1, 2, 3, "a"), (None, 2, 3, "b"), (None, None, 3, "c")],
    )
    df = df.toDF("Tenure", "TENURE", "tenure_months", "id")
    coalesced_df = shaping.coalesce_column_aliases(df, {"tenure_months": "Tenure"})
    assert records(coalesced_df) == [
        {"id": row_id, "tenure_months": value}
        for row_id, value in zip("abc", (1, 2, 3))
    ]


def test_junk_columns_and_incomplete_rows_are_dropped(spark):
    df = table(
        spark,
        "a double, b string, c long, d long, e long",
        [(1.0, "", 0, 0, 0), (math.nan, "x", 0, 0, 0)],
    )
    cleaned_df = shaping.drop_junk_columns(df.toDF("a", "b", "Unnamed: 0", " ", "_c4"))
    assert records(shaping.drop_incomplete(cleaned_df)) == [{"a": 1.0, "b": ""}]
    with pytest.raises(ValueError, match="missing from the input: y, z"):
        shaping.require_columns(cleaned_df, ["a", "y", "z"])


@pytest.fixture
def raw_extracts(tmp_path):
    files = {
        "a.csv": [
            "1,,Male,5,4,1,0,Basic,Monthly,100,15,1",
            "1,30.9,Male,4,4,2,0,Basic,Monthly,200,15,1",
            "," * 11,
        ],
        "b.csv": [
            "1,60,Male,5,4,1,0,Basic,Monthly,300,15,0",
            "2,40,Female,0,-1,1,9,Gold,Annual,400,3,0",
        ],
    }
    (tmp_path / "raw").mkdir()
    for name, lines in files.items():
        (tmp_path / "raw" / name).write_bytes(
            "\r\n".join([HEADER, *lines, ""]).encode()
        )
    return str(tmp_path / "raw")


def test_cleaning_keeps_first_complete_row_per_customer_in_file_order(
    spark, raw_extracts, tmp_path
):
    report = extracts.clean_extract_files(
        spark, raw_extracts, str(tmp_path / "processed.csv")
    )
    cleaned_rows = collect_sorted_tuples(
        report.processed,
        "customer_id",
        "age",
        "spend_per_usage",
        "spending_group",
        "tenure_group",
    )
    assert cleaned_rows == [
        (1, 30, 40.0, "Low", "<1yr"),
        (2, 40, None, "Very High", None),
    ]
    assert (
        report.repeated_ids,
        report.nulls_per_column["age"],
        report.nulls_per_column["churn"],
    ) == (2, 2, 1)


@pytest.mark.parametrize(
    "contract", ['"a, ""b"""', '"two\nlines"'], ids=["split", "line breaks in cells"]
)
def test_large_extract_is_split_unless_multiline_and_keeps_line_numbers(
    spark, tmp_path, contract
):
    session = spark.newSession()
    extract_path = tmp_path / "large.csv"
    session.conf.set(CSV_MULTI_LINE_SETTING, "\n" in contract)
    session.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    extract_path.write_text(
        "\n".join(
            [
                HEADER,
                *(f"{n},30,,5,4,1,0,Basic,{contract},100,15,1" for n in range(1, 301)),
            ]
        )
    )
    assert (read_csv(session, str(extract_path)).rdd.getNumPartitions() > 1) == (
        "\n" not in contract
    )
    rows = collect_sorted_tuples(
        extracts.read_extracts(session, str(extract_path)),
        "row_id.line",
        "customer_id",
        "gender",
    )
    assert rows == [(n, n, None) for n in range(1, 301)]


def test_large_unsplittable_extract_is_repartitioned_and_keeps_line_numbers(
    spark, tmp_path
):
    session = spark.newSession()
    extract_path = tmp_path / "large.csv"
    session.conf.set("spark.sql.files.maxPartitionBytes", "4k")
    extract_path.write_text(
        "\n".join(
            [
                HEADER,
                *(
                    f'{n},30,,5,4,1,0,Basic,"two\nlines",100,15,1'
                    for n in range(1, 301)
                ),
            ]
        )
    )
    df = extracts.read_extracts(session, str(extract_path))
    assert (
        len(set(collect_sorted_tuples(df.select(F.spark_partition_id().alias("task")))))
        > 1
    )
    expected = [(n, n, "two\nlines") for n in range(1, 301)]
    assert (
        collect_sorted_tuples(df, "row_id.line", "customer_id", "contract_length")
        == expected
    )


def test_feature_file_preserves_precomputed_features(spark, raw_extracts, tmp_path):
    cleaned_df = extracts.clean_extracts(extracts.read_extracts(spark, raw_extracts))
    extracts.write_with_headers(
        cleaned_df.withColumn("avg_monthly_spend", F.lit(7.5)),
        str(tmp_path / "processed.csv"),
    )
    features_df = extracts.build_feature_file(
        spark, str(tmp_path / "processed.csv"), str(tmp_path / "features"), AS_OF
    )
    assert collect_sorted_tuples(
        features_df, "avg_monthly_spend", "churn_risk_score"
    ) == [(7.5, pytest.approx(0.35)), (7.5, 1.0)]


def test_model_matrix_unions_extracts_by_name_and_quarantines_unknown_categories(
    spark, raw_extracts, tmp_path
):
    first_df, second_df = (
        extracts.read_extracts(spark, f"{raw_extracts}/{name}")
        for name in ("a.csv", "b.csv")
    )
    matrix_df = extracts.build_model_matrix(
        [first_df, second_df.select(*reversed(second_df.columns))],
        str(tmp_path / "out"),
    )
    assert collect_sorted_tuples(matrix_df, "age", "gender_male", "churn") == [
        (30.9, 1, 1),
        (60.0, 1, 0),
    ]
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out" / "unknown_categories")),
        "subscription_type",
    ) == [("Gold",)]
