"""Checking raw responses, decoding the good ones and setting the others aside.

Every response gets the first status that applies:

* ``unknown_dataset``: it belongs to none of the expected feeds;
* ``no_body``: the body is null or blank;
* ``malformed``: the body is not exactly one strictly valid JSON value;
* ``wrong_shape``: it is not an array, or for a document feed not an object with a known section;
* ``empty``: an array without elements, which is no failure;
* ``ok``.

An element of an ``ok`` array is accepted if it is an object whose required field is a readable
integer. A document is one accepted element.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from hashmark.functions import json_text
from hashmark.operators.filters import column
from hashmark.operators.versions import keep_latest
from hashmark.sources.datasets import Dataset
from hashmark.sources.schemas import BIGINT, RAW_FEEDS, RESPONSES, Feed
from hashmark.sources.tables import Table
from hashmark.storage import materialize

_REQUEST_COLUMNS = [name for name in RESPONSES.schema.names if name != "body"]


class BadResponseError(ValueError):
    """A response failed, or held a rejected element, where that was not allowed."""


@dataclass(frozen=True)
class ScreenedResponses:
    """Screened responses, with one row per element or per response without elements.

    Beside the request, ``rows`` has ``status``, ``record_index`` and ``accepted``. ``body`` is set
    only for failed responses, ``element`` only for rejected elements, and ``record`` holds what was
    read from an accepted one.
    """

    rows: DataFrame

    def materialized(self) -> ScreenedResponses:
        """The same intake computed once, so that its several outputs share one parse."""
        return ScreenedResponses(materialize(self.rows))

    def accepted(self) -> DataFrame:
        """The request, ``record_index`` and ``record`` of every accepted element."""
        return self.rows.filter("accepted").select(
            *_REQUEST_COLUMNS, "record_index", "record"
        )

    def records(self, feed: Feed) -> DataFrame:
        """The accepted records as rows of the feed, after ``response_id`` and ``record_index``."""
        values = (
            column(name) if name in feed.request else F.col("record")[name].alias(name)
            for name in dict.fromkeys([*feed.schema.names, *feed.request])
        )
        return self.accepted().select("response_id", "record_index", *values)

    def latest_per(self, request: Sequence[str]) -> ScreenedResponses:
        """Only the last ``ok`` answer to each request; failed and empty ones never hide it."""
        answers = self.rows.filter(F.col("record_index") == 0)
        order = ["fetched_at", "response_id"]
        last = keep_latest(answers.select(*request, *order), request, order)
        return ScreenedResponses(
            self.rows.join(last.select("response_id"), "response_id", "left_semi")
        )

    def failed_responses(self) -> DataFrame:
        """The responses that are neither ok nor empty, with their status and body."""
        return self.rows.filter(_has_failed()).select(
            *_REQUEST_COLUMNS, "status", "body"
        )

    def rejected_elements(self) -> DataFrame:
        """The unusable elements of ok responses, with their position and JSON text."""
        rejected = self.rows.filter(_is_rejected())
        return rejected.select("response_id", "dataset", "record_index", "element")

    def summary(self) -> DataFrame:
        """Each response with its status and its numbers of accepted and rejected elements."""
        return self.rows.groupBy("response_id", "dataset", "status").agg(
            F.count_if("accepted").alias("accepted"),
            F.count_if(_is_rejected()).alias("rejected"),
        )

    def set_aside(self, output_dir: str, batch: int | None = None) -> None:
        """Write the quarantine: as two new datasets, or as a numbered batch of two tables."""
        for name, rows in (
            ("failed_responses", self.failed_responses()),
            ("rejected_elements", self.rejected_elements()),
        ):
            path = f"{output_dir}/{name}.parquet"
            if batch is None:
                Dataset(rows.sparkSession, path).write(rows)
            else:
                Table(rows.sparkSession, path).append(rows, batch)

    def require_clean(self) -> None:
        """Raise ``BadResponseError`` for the first response that failed or lost an element."""
        bad = (
            self.rows.filter(_has_failed() | _is_rejected())
            .select("response_id", "dataset", "status", "record_index")
            .orderBy("response_id", "record_index")
            .first()
        )
        if bad is not None:
            fault = (
                f"element {bad.record_index} is rejected"
                if bad.status == "ok"
                else bad.status
            )
            raise BadResponseError(
                f"response {bad.response_id} of {bad.dataset}: {fault}"
            )


def screen_responses(
    responses: DataFrame, feeds: Sequence[Feed] = RAW_FEEDS
) -> ScreenedResponses:
    """Check responses of any datasets; ``record`` is an element's marked JSON text."""
    return _parse_responses(responses, feeds, [], F.col("_element"))


def validate(
    responses: DataFrame, feeds: Sequence[Feed] = RAW_FEEDS
) -> ScreenedResponses:
    """Check responses of any datasets once, keeping the verdicts but not the records."""
    return ScreenedResponses(
        screen_responses(responses, feeds).rows.drop("record")
    ).materialized()


def decode(responses: DataFrame, feed: Feed) -> ScreenedResponses:
    """Check the responses of one feed; ``record`` is a struct of its declared fields."""
    fields = [field for field in feed.schema if field.name not in feed.request]
    record = F.struct(
        *json_text.read_members(F.col("_members"), fields, feed.strict_text)
    )
    own = responses.filter(F.col("dataset") == feed.name)
    return _parse_responses(own, [feed], [field.name for field in fields], record)


def load(responses: DataFrame, feed: Feed, output_dir: str) -> ScreenedResponses:
    """Decode the responses of one feed once, and quarantine what is unusable."""
    intake = decode(responses, feed).materialized()
    intake.set_aside(quarantine_dir(output_dir, feed))
    return intake


def quarantine_dir(output_dir: str, feed: Feed) -> str:
    """Where a feed's quarantine tables lie, so that several feeds can share an output folder."""
    return f"{output_dir}/quarantine/{feed.name}"


def _parse_responses(
    responses: DataFrame, feeds: Sequence[Feed], names: Sequence[str], record: Column
) -> ScreenedResponses:
    wanted = dict.fromkeys(
        [*names, *(feed.required for feed in feeds if feed.required)]
    )
    elements = (
        _ensure_parallelism(responses)
        .withColumn("_elements", _elements(feeds))
        .withColumn("status", _response_status(feeds))
        .withColumn("body", F.when(_has_failed(), F.col("body")))
        .select("*", F.posexplode_outer("_elements").alias("record_index", "_element"))
        # Behind a generator, the parse is not copied into every filter that mentions its result.
        .withColumn(
            "_members",
            F.explode(F.array(json_text.parse_members(F.col("_element"), wanted))),
        )
        .withColumn("accepted", _is_accepted(feeds))
    )
    return ScreenedResponses(
        elements.select(
            *_REQUEST_COLUMNS,
            "status",
            "body",
            "record_index",
            "accepted",
            F.when(
                _is_rejected(), json_text.remove_string_markers(F.col("_element"))
            ).alias("element"),
            record.alias("record"),
        )
    )


def _ensure_parallelism(responses: DataFrame) -> DataFrame:
    """Bodies compress so well that a scan with too few tasks for the cores can be much work."""
    cores = responses.sparkSession.sparkContext.defaultParallelism
    if responses.isStreaming or 2 * responses.rdd.getNumPartitions() > cores:
        return responses
    return responses.repartition(cores, "response_id")


def _by_dataset(values: dict[str, Column]) -> Column:
    return F.coalesce(
        *(F.when(F.col("dataset") == name, value) for name, value in values.items())
    )


def _elements(feeds: Sequence[Feed]) -> Column:
    """The elements of a body that has the shape of its feed; otherwise null."""
    text = json_text.add_string_markers(F.col("body"))
    arrays = F.col("dataset").isin([feed.name for feed in feeds if not feed.sections])
    elements = F.when(arrays, json_text.parse_strict_array(text))
    for feed in feeds:
        if feed.sections:
            document = json_text.parse_strict_document(text, feed.sections)
            elements = elements.when(F.col("dataset") == feed.name, document)
    return elements


def _response_status(feeds: Sequence[Feed]) -> Column:
    dataset = F.col("dataset")
    body = F.col("body")
    elements = F.col("_elements")
    return (
        F.when(
            dataset.isNull() | ~dataset.isin([f.name for f in feeds]), "unknown_dataset"
        )
        .when(F.size(elements) > 0, "ok")
        .when(elements.isNotNull(), "empty")
        .when(body.isNull() | body.rlike(r"\A\s*\z"), "no_body")
        .when(
            json_text.is_valid_json(json_text.add_string_markers(body)), "wrong_shape"
        )
        .otherwise("malformed")
    )


def _is_accepted(feeds: Sequence[Feed]) -> Column:
    def is_usable(feed: Feed) -> Column:
        if feed.required is None:
            return json_text.is_object(F.col("_element"))
        value = json_text.get_member(F.col("_members"), feed.required)
        declared = {field.name: field.dataType for field in feed.schema}
        return json_text.read_as(value, declared.get(feed.required, BIGINT)).isNotNull()

    return F.coalesce(
        _by_dataset({feed.name: is_usable(feed) for feed in feeds}), F.lit(False)
    )


def _has_failed() -> Column:
    return ~F.col("status").isin("ok", "empty")


def _is_rejected() -> Column:
    return (F.col("status") == "ok") & ~F.col("accepted")
