"""Train a model, save it and apply the saved model."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, exists

from longfolio.functions.text import join_sentences
from longfolio.models.keyword_growth import expand_dictionary
from longfolio.models.section_classifier import SectionClassifier
from longfolio.models.token_estimator import TokenEstimator
from longfolio.operators.counting import with_body_counts
from longfolio.operators.sections import classify_headings, explode_sections
from longfolio.queries.inputs import load_led_and_px_tokenizers, keywords
from longfolio.sources.tables import read_table
from longfolio.workspace import make_scratch_path


def _read_train_and_holdout(
    spark: SparkSession, sf_dir: str
) -> tuple[DataFrame, DataFrame]:
    papers = read_table(spark, sf_dir, "papers")
    is_train = col("orig_split") == "train"
    return papers.filter(is_train), papers.filter(~is_train)


def token_count_estimator(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a token estimator on the training set; return estimated and actual holdout counts.

    Estimates come from the saved model, which uses only the body's length and composition.
    """
    path = f"{output or make_scratch_path(spark, 'model')}/token_estimator.json"
    train, holdout = _read_train_and_holdout(spark, sf_dir)
    tokenizers = load_led_and_px_tokenizers(spark, sf_dir)
    body = join_sentences("article_text")
    TokenEstimator.fit(with_body_counts(train, tokenizers), body).save(spark, path)
    estimates = TokenEstimator.load(spark, path).with_estimates(holdout, body)
    return with_body_counts(estimates, tokenizers).select(
        "line_id", "led_tokens", "px_tokens", "led_estimate", "px_estimate"
    )


def section_class_model(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Fit a classifier on training sections labelled by heading; predict holdout section classes.

    ``heading_class`` is the label derived from the heading, if any. Predictions use only the text.
    """
    path = f"{output or make_scratch_path(spark, 'model')}/section_classifier"
    dictionary = keywords(spark, sf_dir)
    has_text = exists("sentences", lambda sentence: sentence != "")
    train, holdout = (
        classify_headings(explode_sections(papers).filter(has_text), dictionary)
        for papers in _read_train_and_holdout(spark, sf_dir)
    )
    SectionClassifier.fit(train).save(path)
    predictions = SectionClassifier.load(spark, path).with_predictions(holdout)
    heading_class = col("section_class").alias("heading_class")
    return predictions.select("line_id", "position", heading_class, "predicted_class")


def keyword_expansion(
    spark: SparkSession, sf_dir: str, output: str | None = None
) -> DataFrame:
    """Expand the keyword dictionary from the headings and save it as a table the filters can use.

    A word is added to a class when at least 5 headings containing it have that class, and these
    make up at least 80% of its classified headings and 25% of all its headings. ``added_round`` is
    the iteration in which it was added, or 0 for seed keywords.
    """
    path = f"{output or make_scratch_path(spark, 'model')}/grown_keywords"
    seed_keywords = read_table(spark, sf_dir, "section_keywords")
    expanded_keywords = expand_dictionary(
        read_table(spark, sf_dir, "papers"), seed_keywords
    )
    expanded_keywords.write.mode("overwrite").parquet(path)
    return spark.read.schema(expanded_keywords.schema).parquet(path)
