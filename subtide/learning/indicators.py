"""Logistic regression on sets of names, with each name encoded as a binary indicator feature."""

from pyspark.ml.feature import CountVectorizer
from pyspark.sql import DataFrame

from subtide.learning.logistic import build_regularised_estimator
from subtide.operators.frames import aggregate, create_local_df

# The coefficients themselves are the output, so run the solver until the loss stops changing.
TOLERANCE = 1e-15


def fit_odds_ratios(examples_df: DataFrame) -> DataFrame:
    """Return the example count (`size`), positive count (`positives`) and fitted `odds_ratio` for each `name`.

    `examples_df` is a materialized table with a set of `names`, a `label` and a frequency weight `copies`.
    The sets are encoded as sparse vectors for Spark ML. The odds ratio is null if only one class is present.
    """
    exploded_df = examples_df.selectExpr("explode(names) AS name", "label", "copies")
    counts_df = aggregate(
        exploded_df, ["name"], size="sum(copies)", positives="sum(copies * label)"
    )
    num_examples, num_positives = examples_df.selectExpr(
        "sum(copies)", "sum(copies * label)"
    ).first()
    if num_positives in (0, num_examples):
        return counts_df.selectExpr("*", "double(NULL) AS odds_ratio")

    encoder = CountVectorizer(
        inputCol="names", outputCol="features", vocabSize=counts_df.count()
    ).fit(examples_df)
    model = (
        build_regularised_estimator(num_examples, TOLERANCE)
        .setWeightCol("copies")
        .fit(encoder.transform(examples_df))
    )
    terms = zip(encoder.vocabulary, model.coefficients.toArray().tolist())
    weights_df = create_local_df(
        examples_df.sparkSession, terms, "name string, weight double"
    )
    return counts_df.join(weights_df, "name").selectExpr(
        "* EXCEPT (weight)", "exp(weight) AS odds_ratio"
    )
