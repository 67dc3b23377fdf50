"""Jobs that train on curated rows to predict missing labels. Each writes ``predictions`` and ``accuracy``."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from clearshelf.operators import classifiers
from clearshelf.operators.themes import suggest_themes
from clearshelf.sources.storage import checkpoint
from clearshelf.sources.tables import Folders, Tables
from clearshelf.sources.versions import publish

log = logging.getLogger(__name__)


def license_prose_classifier(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Predict the licence of articles with only a free-text notice, training on notices that have a link."""
    tables = Tables(spark, data_dir)
    predictions = _train_and_predict(
        tables, output_dir, classifiers.notice_examples(tables.spread("docs"))
    )
    return predictions.select("doc_id", "label", "split", "predicted", "confidence")


def article_type_classifier(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Predict article types to impute missing values and flag letters mislabelled as research."""
    tables = Tables(spark, data_dir)
    return _train_and_predict(
        tables, output_dir, classifiers.article_examples(tables.spread("docs"))
    ).selectExpr(
        "doc_id",
        "label",
        "split",
        "predicted",
        "confidence",
        "coalesce(label != predicted, false) AS disputed",
    )


def citation_rule_classifier(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Classify citations as obligatory or voluntary from their text, to impute missing rule labels."""
    tables = Tables(spark, data_dir)
    predictions = _train_and_predict(
        tables, output_dir, classifiers.rule_examples(tables.spread("citations"))
    )
    probabilities = predictions.withColumn(
        "p_obligation", expr("if(predicted = 'obligation', confidence, 1 - confidence)")
    )
    prediction_expr = "CASE WHEN p_obligation >= 0.5 THEN 'obligation' WHEN p_obligation < 0.5 THEN 'voluntary' END AS predicted"
    return probabilities.selectExpr(
        "citation_id", "label", "split", prediction_expr, "p_obligation"
    )


def citation_theme_linker(
    spark: SparkSession, data_dir: Folders, output_dir: str | None = None
) -> DataFrame:
    """Suggest the cited theme for citations that have a passage but no valid theme id."""
    tables = Tables(spark, data_dir)
    with publish(tables, output_dir) as output:
        suggestions = output.write(
            "predictions", suggest_themes(tables.spread("citations"), tables["themes"])
        )
        metric_exprs = [
            "count(*) AS test_rows",
            "avg(int(suggested_theme_id <=> true_theme_id)) AS accuracy",
        ]
        _report_accuracy(
            output, suggestions.where("split = 'test'").selectExpr(*metric_exprs)
        )
    return suggestions


def _train_and_predict(
    tables: Tables, output_dir: str | None, examples: DataFrame
) -> DataFrame:
    """Fit on the training split, save the ``model``, and score all rows with the reloaded model."""
    examples = checkpoint(examples)
    with publish(tables, output_dir) as output:
        model = output.write(
            "model", classifiers.train(examples.where("split = 'train'"))
        )
        predictions = output.write(
            "predictions", classifiers.predict(model, examples).drop("terms")
        )
        _report_accuracy(output, classifiers.accuracy(predictions))
    return predictions


def _report_accuracy(output: Tables, accuracy: DataFrame) -> None:
    log.info(
        "on held-out rows: %s", output.write("accuracy", accuracy).first().asDict()
    )
