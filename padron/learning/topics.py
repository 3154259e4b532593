"""Cluster chatbot conversations into topics using TF-IDF and k-means."""

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import IDF, HashingTF, Normalizer, StopWordsRemover
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from padron.functions.text import name_key
from padron.functions.times import period_start
from padron.learning.clustering import fit_best_k_means
from padron.operators.groups import top_k
from padron.plans.chat.conversations import ASSISTANT, split_transcript
from padron.sinks.files import publish
from padron.sources.programme import MINGA
from padron.sources.tables import Tables
from padron.storage import materialize, resolve_output_folder

_NUM_HASHED_FEATURES = 2**16
_TERMS_PER_TOPIC = 5


def chat_topic_discovery(
    spark: SparkSession, data_dir: str, output: str | None = None, k: int = 8
) -> DataFrame:
    """Assign each current conversation to one of `k` topics by clustering TF-IDF vectors.

    Uses all user messages and the summary. Assistant replies are excluded because their
    boilerplate would form separate topics. Stop words are removed and all other words are weighted
    by IDF. Each topic is described by its most distinctive `terms`; a conversation that shares no
    word with any other gets a null topic. Writes `chat_topics/` with the `model`, the tagged
    `conversations`, and `months`: each topic's conversation count and share per month.
    """
    output_dir = f"{resolve_output_folder(spark, output)}/chat_topics"
    user_messages = F.filter(
        split_transcript("transcript"), lambda text: ~text.startswith(f"{ASSISTANT}:")
    )
    chats_df = materialize(
        Tables(spark, data_dir)
        .current(
            MINGA, "row_id", "event_time", "transcript", "preguntas_usuario", "resumen"
        )
        .select(
            "row_id",
            period_start("event_time", "month").alias("month"),
            _distinct_content_words(
                F.concat_ws(" ", user_messages, "preguntas_usuario", "resumen")
            ).alias("words"),
        )
    )
    tagged_df = publish(
        _assign_topics(chats_df, k, f"{output_dir}/model"), output_dir, "conversations"
    )
    monthly_df = tagged_df.groupBy("month", "topic", "terms").agg(
        F.count("*").alias("conversations")
    )
    share = F.col("conversations") / F.sum("conversations").over(
        Window.partitionBy("month")
    )
    publish(monthly_df.withColumn("share", share), output_dir, "months")
    return tagged_df


def _assign_topics(chats_df: DataFrame, k: int, model_path: str) -> DataFrame:
    untagged_df = chats_df.selectExpr(
        "row_id", "month", "int(NULL) AS topic", "string(NULL) AS terms"
    )
    if chats_df.isEmpty():
        return untagged_df
    tfidf_model = Pipeline(
        stages=[
            HashingTF(
                inputCol="words",
                outputCol="counts",
                numFeatures=_NUM_HASHED_FEATURES,
                binary=True,
            ),
            IDF(inputCol="counts", outputCol="weights", minDocFreq=2),
            Normalizer(inputCol="weights", outputCol="features"),
        ]
    ).fit(chats_df)
    features_df = materialize(
        tfidf_model.transform(chats_df).select(*chats_df.columns, "features")
    )
    is_nonzero = F.exists(F.unwrap_udt("features")["values"], lambda weight: weight > 0)
    if features_df.filter(is_nonzero).isEmpty():
        return untagged_df
    kmeans_model = fit_best_k_means(features_df.filter(is_nonzero), k)
    PipelineModel([*tfidf_model.stages, kmeans_model]).write().overwrite().save(
        model_path
    )

    topic = F.when(is_nonzero, F.col("prediction")).alias("topic")
    tagged_df = materialize(
        kmeans_model.transform(features_df).select(*chats_df.columns, topic)
    )
    with_terms_df = tagged_df.join(
        F.broadcast(_describe_topics(tagged_df)), "topic", "left"
    )
    return with_terms_df.select(*untagged_df.columns)


def _describe_topics(tagged_df: DataFrame) -> DataFrame:
    """Return one row per topic with its most overrepresented `terms` relative to all topics."""
    tagged_df = tagged_df.filter("topic IS NOT NULL")
    topic_sizes_df = tagged_df.groupBy("topic").agg(F.count("*").alias("size"))
    topic_freq = F.col("count") / F.col("size")
    overall_freq = F.sum("count").over(Window.partitionBy("word")) / tagged_df.count()
    term_scores_df = (
        tagged_df.select("topic", F.explode("words").alias("word"))
        .groupBy("topic", "word")
        .count()
        .join(F.broadcast(topic_sizes_df), "topic")
        .withColumn("excess", topic_freq * F.log(topic_freq / overall_freq))
    )
    top_terms_df = top_k(
        term_scores_df, [F.desc("excess"), "word"], _TERMS_PER_TOPIC, per=["topic"]
    )
    ranked_term = F.when(
        (F.col("excess") > 0) | (F.col("position") == 1), F.struct("position", "word")
    )
    terms = F.array_join(F.sort_array(F.collect_list(ranked_term))["word"], " ")
    return top_terms_df.groupBy("topic").agg(terms.alias("terms"))


def _distinct_content_words(text: Column) -> Column:
    """Remove stop words and deduplicate, so a repeated phrase counts once per conversation."""
    stop_words = _tokenize(
        F.lit(" ".join(StopWordsRemover.loadDefaultStopWords("spanish")))
    )
    return F.array_except(_tokenize(text), F.array_append(stop_words, ""))


def _tokenize(text: Column) -> Column:
    return F.split(F.coalesce(name_key(text), F.lit("")), " ")
