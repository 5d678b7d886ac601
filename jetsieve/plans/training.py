"""Training jobs for classifiers that predict from review text whether the reviewer recommends the airline.

Each job writes its ``model`` or ``weights``, the ``scores`` of all reviews, per-split ``metrics`` (loss, accuracy,
precision, recall, F1) and ``confusion_matrix``, and its loss ``history``. Logistic regression jobs also write the
tokenised ``reviews`` and the ``missing_words`` that have no vector. Network jobs also write a ``curve`` with one row
per update, whereas their ``history`` has one per epoch. Models are fitted on the training split only.
"""

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import asdict, replace
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from jetsieve.core.bounded import cached, create_local_df
from jetsieve.core.filesystem import write_small_file
from jetsieve.core.grouping import latest_per_key, union_by_name
from jetsieve.core.scratch import materialize, save_table, new_scratch_path
from jetsieve.functions.scores import predicted_class, recommendation_label
from jetsieve.models.logistic import Snapshot
from jetsieve.models.networks import ONE_FIELD, TWO_FIELD, Network, Weights
from jetsieve.models.pooled import (
    PooledClassifier,
    fit_pooled,
    add_pooled_features,
    repartition_for_features,
)
from jetsieve.models.recipes import save_recipe
from jetsieve.models.recurrent import SequenceInputs
from jetsieve.models.recurrent_training import TrainingSettings, train_network
from jetsieve.models.training_progress import CURVE_SCHEMA, summarize_epochs
from jetsieve.models.weights import load_weights, weights_table
from jetsieve.operators.cleaning import clean_reviews, clean_extracted
from jetsieve.operators.evaluation import (
    classification_report,
    unpivot_confusion_matrix,
)
from jetsieve.operators.normalization import (
    BODY_CONFIG,
    BODY_AND_HEADER_CONFIG,
    BODY_WITHOUT_DIGITS_CONFIG,
    NormalizationConfig,
)
from jetsieve.operators.review_pages import extract_reviews, deduplicate_reviews
from jetsieve.operators.splits import (
    DEFAULT_SEEDS,
    TWO_FIELD_SEEDS,
    SplitSeeds,
    split_name,
)
from jetsieve.operators.word_embeddings import find_tokens_without_vector
from jetsieve.plans.corpus import (
    REVIEW_KEY,
    Corpus,
    load_embeddings,
    load_network,
    load_normalizer,
    load_reviews,
    load_sequence_inputs,
)
from jetsieve.sources.csv_files import write_csv
from jetsieve.sources.tables import read_table
from jetsieve.sources.versions import (
    latest_version,
    new_version,
    publish_table,
    read_published_table,
)

_log = logging.getLogger(__name__)

_METRICS_SCHEMA = "train_loss double, valid_loss double, valid_accuracy double"
_EXAMPLE_COLUMNS = (*REVIEW_KEY, "split_name", "label")


def _build_examples(
    texts: DataFrame, seeds: SplitSeeds, feature_columns: Sequence[str]
) -> DataFrame:
    split = split_name("review_id", seeds)
    label = recommendation_label()
    return texts.withColumns({"split_name": split, "label": label}).select(
        *_EXAMPLE_COLUMNS, *feature_columns
    )


def _filter_by_split(examples: DataFrame, *names: str) -> DataFrame:
    return examples.where(F.col("split_name").isin(*names))


def _build_pooled_examples(
    corpus: Corpus, embeddings: DataFrame, seeds: SplitSeeds
) -> DataFrame:
    texts = repartition_for_features(corpus.texts, REVIEW_KEY, corpus.recipe)
    return _build_examples(
        add_pooled_features(texts, REVIEW_KEY, corpus.recipe, embeddings),
        seeds,
        ["features"],
    )


def _write_evaluation(scored_df: DataFrame, version_dir: str) -> DataFrame:
    prediction = predicted_class(F.col("logit")).alias("prediction")
    scores = save_table(
        scored_df.select(*_EXAMPLE_COLUMNS, "logit", prediction),
        f"{version_dir}/scores",
    )
    metrics = save_table(
        classification_report(scores, ["split_name"]), f"{version_dir}/metrics"
    )
    unpivot_confusion_matrix(metrics, ["split_name"]).write.parquet(
        f"{version_dir}/confusion_matrix"
    )
    return scores


def _build_learning_curve(
    spark: SparkSession, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Return one row per update, with the training loss before it and the validation metrics after it."""
    updates = [
        (step_no, before.train_loss, after.valid_loss, after.valid_accuracy)
        for step_no, (before, after) in enumerate(pairwise(snapshots), 1)
        if before.train_loss is not None
    ]
    return create_local_df(spark, updates, f"step_no int, {_METRICS_SCHEMA}")


def _train_pooled(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    corpus: Corpus,
    seeds: SplitSeeds = DEFAULT_SEEDS,
) -> DataFrame:
    embeddings = materialize(
        load_embeddings(spark, data_dir, corpus.vocabulary), "embeddings"
    )
    with new_version(spark, output_dir) as version_dir, cached(
        _build_pooled_examples(corpus, embeddings, seeds)
    ) as examples:
        write_csv(corpus.encoded(), f"{version_dir}/reviews")
        find_tokens_without_vector(embeddings).write.parquet(
            f"{version_dir}/missing_words"
        )
        snapshots = fit_pooled(examples, corpus.recipe)
        model = snapshots[-1].model
        _build_learning_curve(spark, snapshots).write.parquet(f"{version_dir}/history")
        PooledClassifier(corpus.recipe, embeddings, model).save(f"{version_dir}/model")
        return _write_evaluation(
            examples.withColumn("logit", model.logit()), version_dir
        )


def train_review_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save a classifier on review bodies."""
    return _train_pooled(
        spark, data_dir, output_dir, Corpus.load(spark, data_dir, BODY_CONFIG)
    )


def train_review_classifier_no_digits(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save a classifier on review bodies with digits removed before tokenisation."""
    return _train_pooled(
        spark,
        data_dir,
        output_dir,
        Corpus.load(spark, data_dir, BODY_WITHOUT_DIGITS_CONFIG),
    )


def train_two_field_classifier(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train, evaluate and save a classifier on body and header, encoded separately with a shared vocabulary."""
    return _train_pooled(
        spark,
        data_dir,
        output_dir,
        Corpus.load(spark, data_dir, BODY_AND_HEADER_CONFIG),
        TWO_FIELD_SEEDS,
    )


def train_classifier_from_pages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract reviews from the stored pages, then train and save a classifier on their bodies.

    Reviews are deduplicated to their latest version, so copies of test reviews cannot leak into the training split.
    """
    pages = read_table(spark, data_dir, "review_pages", spread=True).select(
        "page_id", "fetched_at", "html"
    )
    reviews = deduplicate_reviews(clean_extracted(extract_reviews(pages)).rows)
    return _train_pooled(
        spark,
        data_dir,
        output_dir,
        Corpus.build(reviews, load_normalizer(spark, data_dir), BODY_CONFIG),
    )


def training_history(
    spark: SparkSession, data_dir: str, n_stages: int = 6
) -> DataFrame:
    """Return the body classifier's training loss, validation loss and validation accuracy at ``n_stages`` stages.

    Stages are evenly spaced over a single fit, from the initial to the final model; a short fit repeats snapshots.
    ``passes`` is the number of passes over the training data, up to and including the one that evaluated the stage.
    """
    if n_stages < 2:
        raise ValueError("n_stages must be at least 2")
    corpus = Corpus.load(spark, data_dir, BODY_CONFIG)
    embeddings = load_embeddings(spark, data_dir, corpus.vocabulary)
    with cached(
        _filter_by_split(
            _build_pooled_examples(corpus, embeddings, DEFAULT_SEEDS), "train", "valid"
        )
    ) as examples:
        snapshots = fit_pooled(examples, corpus.recipe)
    stages = [
        snapshots[stage * (len(snapshots) - 1) // (n_stages - 1)]
        for stage in range(n_stages)
    ]
    rows = [
        (stage_no, s.passes, s.train_loss, s.valid_loss, s.valid_accuracy)
        for stage_no, s in enumerate(stages, 1)
    ]
    return create_local_df(spark, rows, f"stage_no int, passes int, {_METRICS_SCHEMA}")


def saved_fit_validation_curves(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the one-field and two-field classifiers, and return their saved learning curves.

    Each row is one weight update, with the training loss before it and the validation metrics after it.
    """
    root_dir = output_dir or new_scratch_path(spark, "classifiers")
    curves = []
    for model_name, train_fn in {
        "one_field": train_review_classifier,
        "two_field": train_two_field_classifier,
    }.items():
        train_fn(spark, data_dir, f"{root_dir}/{model_name}")
        curves.append(
            read_published_table(spark, f"{root_dir}/{model_name}", "history").select(
                F.lit(model_name).alias("model"), "*"
            )
        )
    return union_by_name(curves)


def _load_latest_scrapes(
    spark: SparkSession, data_dir: str, recipe: NormalizationConfig
) -> DataFrame:
    scrapes = clean_reviews(read_table(spark, data_dir, "raw_reviews")).rows
    projected_df = scrapes.select(
        *REVIEW_KEY, "scraped_at", "recommended", *recipe.fields
    )
    return latest_per_key(projected_df, REVIEW_KEY, ["scraped_at"])


def score_scraped_reviews(
    spark: SparkSession, data_dir: str, model_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Score each review's latest clean scrape with the classifier that a training job saved in ``model_dir``."""
    classifier = PooledClassifier.load(
        spark, f"{latest_version(spark, model_dir)}/model"
    )
    scrapes = _load_latest_scrapes(spark, data_dir, classifier.recipe)
    labeled_df = scrapes.select(
        *REVIEW_KEY, recommendation_label().alias("label"), *classifier.recipe.fields
    )
    scores = classifier.score(labeled_df, REVIEW_KEY, load_normalizer(spark, data_dir))
    return publish_table(
        scores.withColumn("prediction", predicted_class(F.col("logit"))),
        output_dir,
        "scores",
    )


def score_with_saved_model(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Train and save the body classifier, then load it in a separate step to score the scraped reviews."""
    root_dir = output_dir or new_scratch_path(spark, "train-and-score")
    train_review_classifier(spark, data_dir, f"{root_dir}/training")
    return score_scraped_reviews(
        spark, data_dir, f"{root_dir}/training", f"{root_dir}/scoring"
    )


def _fit_network(
    examples: DataFrame,
    inputs: SequenceInputs,
    network: Network,
    settings: TrainingSettings,
    root_dir: str,
    version_dir: str,
    start: Weights | None = None,
) -> DataFrame:
    """Train with checkpoints under ``root_dir``, write the results to ``version_dir`` and return the scores."""
    spark = examples.sparkSession
    train_df = _filter_by_split(examples, "train")
    valid_df = _filter_by_split(examples, "valid")
    result = train_network(
        train_df,
        valid_df,
        REVIEW_KEY,
        network,
        inputs,
        settings,
        f"{root_dir}/progress",
        start,
    )
    create_local_df(spark, result.curve, CURVE_SCHEMA).coalesce(1).write.parquet(
        f"{version_dir}/curve"
    )
    epoch_metrics = summarize_epochs(result.curve, settings.epochs)
    create_local_df(spark, epoch_metrics, f"epoch_no int, {_METRICS_SCHEMA}").coalesce(
        1
    ).write.parquet(f"{version_dir}/history")
    save_recipe(spark, version_dir, network.recipe)
    write_small_file(
        spark, f"{version_dir}/training_settings.json", json.dumps(asdict(settings))
    )
    weights_df = save_table(
        weights_table(spark, network, result.weights), f"{version_dir}/weights"
    )
    return _write_evaluation(
        examples.withColumn(
            "logit", inputs.logit(network, load_weights(weights_df, network))
        ),
        version_dir,
    )


def _build_sequence_examples(
    reviews: DataFrame, inputs: SequenceInputs, network: Network, seeds: SplitSeeds
) -> DataFrame:
    sequences_df = inputs.attach(reviews, REVIEW_KEY, network)
    return materialize(
        _build_examples(sequences_df, seeds, network.recipe.token_columns), "examples"
    )


def _train_recurrent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    network: Network,
    seeds: SplitSeeds,
    settings: TrainingSettings,
) -> DataFrame:
    root_dir = output_dir or new_scratch_path(spark, "network")
    inputs = load_sequence_inputs(spark, data_dir, network)
    examples = _build_sequence_examples(
        load_reviews(spark, data_dir), inputs, network, seeds
    )
    with new_version(spark, root_dir) as version_dir:
        return _fit_network(examples, inputs, network, settings, root_dir, version_dir)


def _build_training_settings(
    epochs: int, overrides: Mapping[str, float] | None
) -> TrainingSettings:
    return TrainingSettings(**{"epochs": epochs, **(overrides or {})})


def train_recurrent_classifier(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 6,
    settings: Mapping[str, float] | None = None,
) -> DataFrame:
    """Train the two-layer LSTM on review bodies, and score every review with the saved weights.

    Pass ``output_dir`` to ``score_reviews_recurrent`` as ``weights_dir`` to use the weights, or rerun this job with it
    to resume an interrupted run. ``settings`` can override ``n_shards``, ``updates_per_epoch``, ``batch_size``,
    ``learning_rate``, ``dropout`` and ``seed``.
    """
    return _train_recurrent(
        spark,
        data_dir,
        output_dir,
        ONE_FIELD,
        DEFAULT_SEEDS,
        _build_training_settings(epochs, settings),
    )


def train_recurrent_no_digits(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 20,
    settings: Mapping[str, float] | None = None,
) -> DataFrame:
    """Train the two-layer LSTM for more epochs, on review bodies with digits removed before tokenisation."""
    network = replace(ONE_FIELD, recipe=BODY_WITHOUT_DIGITS_CONFIG)
    return _train_recurrent(
        spark,
        data_dir,
        output_dir,
        network,
        DEFAULT_SEEDS,
        _build_training_settings(epochs, settings),
    )


def train_two_field_recurrent(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    epochs: int = 15,
    settings: Mapping[str, float] | None = None,
) -> DataFrame:
    """Train the body and header LSTMs, and score every review with the saved weights.

    Pass ``output_dir`` to ``score_two_field_recurrent`` as ``weights_dir`` to use the weights, or rerun this job with
    it to resume an interrupted run. See ``train_recurrent_classifier`` for the supported ``settings``.
    """
    return _train_recurrent(
        spark,
        data_dir,
        output_dir,
        TWO_FIELD,
        TWO_FIELD_SEEDS,
        _build_training_settings(epochs, settings),
    )


def recurrent_validation_curves(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: Mapping[str, float] | None = None,
) -> DataFrame:
    """Train and save both recurrent networks, and return their saved learning curves with one row per weight update.

    Rerunning with the same ``output_dir`` resumes an interrupted run from the last completed update.
    """
    root_dir = output_dir or new_scratch_path(spark, "networks")
    curves = []
    for model_name, train_fn in {
        "one_field": train_recurrent_classifier,
        "two_field": train_two_field_recurrent,
    }.items():
        train_fn(spark, data_dir, f"{root_dir}/{model_name}", settings=settings)
        curves.append(
            read_published_table(spark, f"{root_dir}/{model_name}", "curve").select(
                F.lit(model_name).alias("model"), "*"
            )
        )
    return union_by_name(curves)


def fine_tune_saved_network(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    weights_dir: str | None = None,
    epochs: int = 5,
    settings: Mapping[str, float] | None = None,
) -> DataFrame:
    """Fine-tune a saved two-field network on the latest clean scrapes, and compare its scores before and after.

    Initial weights come from ``weights_dir`` if given, otherwise from ``model_weights``; neither is modified. Besides
    the usual training outputs, writes ``comparison`` with loss and accuracy per split and ``stage`` (before or after).
    """
    network, initial_weights = load_network(spark, data_dir, TWO_FIELD, weights_dir)
    root_dir = output_dir or new_scratch_path(spark, "tuned-network")
    inputs = load_sequence_inputs(spark, data_dir, network)
    examples = _build_sequence_examples(
        _load_latest_scrapes(spark, data_dir, network.recipe),
        inputs,
        network,
        TWO_FIELD_SEEDS,
    )
    before_df = materialize(
        examples.select(
            *_EXAMPLE_COLUMNS, inputs.logit(network, initial_weights).alias("logit")
        ),
        "scores-before",
    )
    with new_version(spark, root_dir) as version_dir:
        after_df = _fit_network(
            examples,
            inputs,
            network,
            _build_training_settings(epochs, settings),
            root_dir,
            version_dir,
            initial_weights,
        )
        scores_by_stage = union_by_name(
            [
                before_df.withColumn("stage", F.lit("before")),
                after_df.withColumn("stage", F.lit("after")),
            ]
        )
        comparison = save_table(
            classification_report(scores_by_stage, ["split_name", "stage"]),
            f"{version_dir}/comparison",
        )
    for row in _filter_by_split(comparison, "test").orderBy(F.desc("stage")).collect():
        _log.info(
            "test rows %s tuning: loss %.4f, accuracy %.4f",
            row.stage,
            row.log_loss,
            row.accuracy,
        )
    joined_df = after_df.join(
        before_df.select(*REVIEW_KEY, F.col("logit").alias("logit_before")),
        list(REVIEW_KEY),
    )
    return joined_df.select(*_EXAMPLE_COLUMNS, "logit_before", "logit", "prediction")
