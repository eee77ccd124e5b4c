"""Tests that files written directly by tasks stay intact when a task fails mid-write and is retried."""

import pyarrow as pa
from pyspark import TaskContext

from playmart.llm.files import SharedFolder, read_ranges
from playmart.shipping import ship_package


def test_failed_attempt_leaves_no_visible_file_and_index_references_retry_output(
    spark, tmp_path
):
    ship_package(spark)
    folder = SharedFolder.create(spark, str(tmp_path))

    def encode_and_fail_once(batches):
        for batch in batches:
            yield batch, [f"<{row_id}>".encode() for row_id in batch["id"].to_pylist()]
            if TaskContext.get().attemptNumber() == 0:
                raise OSError("lost on purpose")

    def decode(batch, payloads):
        return pa.record_batch(
            [batch["id"], [bytes(payload).decode() for payload in payloads]],
            ["id", "text"],
        )

    index_schema = "id bigint, file string, offset bigint, length bigint"
    index_df = spark.range(300, numPartitions=3).mapInArrow(
        lambda batches: folder.write_part(".txt", encode_and_fail_once(batches)),
        index_schema,
    )
    decoded_df = read_ranges(folder, index_df, decode, "id bigint, text string")
    assert dict(decoded_df.collect()) == {
        row_id: f"<{row_id}>" for row_id in range(300)
    }
    assert len(list(tmp_path.glob("part-*"))) == 3
