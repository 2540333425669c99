"""Streams that stop, restart and find new checkpoints."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from imageframe.functions import network as N
from imageframe.sources import params as P
from imageframe.streaming import jobs, scoring

STEPS = "run_id bigint, step bigint, attempt int, loss double, logged_at timestamp"


def _log(spark, folder, number, rows):
    """Made-up log rows: run, step and loss, an hour apart."""
    start = dt.datetime(2026, 3, 1)
    rows = [(run, step, 0, loss, start + dt.timedelta(hours=step)) for run, step, loss in rows]
    spark.createDataFrame(rows, STEPS).coalesce(1).write.parquet(str(folder / str(number)))
    return spark.readStream.schema(STEPS).parquet(str(folder / "*"))


def _run(query):
    query.processAllAvailable()
    query.stop()


KINDS = {
    jobs.start_nonfinite_alerts: lambda r: (r.step, r.kind),
    jobs.start_run_progress: lambda r: (r.last_step, r.n_rows),
}


@pytest.mark.parametrize("start", KINDS, ids=lambda f: f.__name__)
def test_tables_by_run_survive_replays_and_new_checkpoints(spark, tmp_path, start):
    nan, table, state = float("nan"), str(tmp_path / "table"), tmp_path / "state"
    read = lambda: {r.run_id: KINDS[start](r) for r in jobs.read_table_by_run(spark, table).collect()}
    alerts = start is jobs.start_nonfinite_alerts
    _run(start(_log(spark, tmp_path / "in", 0, [(1, 5, nan), (2, 3, 1.0)]), table, str(state)))
    _run(start(_log(spark, tmp_path / "in", 1, [(1, 4, nan), (2, 6, nan)]), table, str(state)))
    want = {1: (4, "nan"), 2: (6, "nan")} if alerts else {1: (5, 2), 2: (6, 2)}
    assert read() == want
    # As if the last batch had stopped between the table's commit and the stream's.
    last = max((f for f in (state / "commits").iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
    for file in (last, last.with_name(f".{last.name}.crc")):
        file.unlink(missing_ok=True)
    _run(start(_log(spark, tmp_path / "in", 2, [(3, 9, nan)]), table, str(state)))
    want[3] = (9, "nan") if alerts else (9, 1)
    assert read() == want
    # A new checkpoint on the table that is there, over new rows only.
    _run(start(_log(spark, tmp_path / "later", 0, [(1, 8, nan), (4, 2, nan)]), table, str(tmp_path / "new state")))
    want |= {4: (2, "nan")} if alerts else {1: (8, 2), 4: (2, 1)}
    assert read() == want


def test_files_are_scored_by_the_newest_checkpoint(spark, tmp_path):
    draw = np.random.default_rng(6)
    image = "struct<origin:string,height:int,width:int,nChannels:int,mode:int,data:binary>"
    runs = spark.createDataFrame([(5, "wide_relu", 64), (9, "classic_relu", 256)], "run_id bigint, preset string, crop int")
    schema = "run_id bigint, step bigint, layer int, name string, shape array<int>, data array<double>"

    def add_files(number, ids):
        """Made-up noise images; the file with id 0 can't be decoded."""
        rows = [(i, (f"file:///mnt/imgset/{i}.png", 40 if i else -1, 40, 1, 0, bytearray(draw.integers(0, 256, 1600, np.uint8).tobytes()))) for i in ids]
        spark.createDataFrame(rows, f"file_id bigint, image {image}").coalesce(1).write.parquet(str(tmp_path / "files" / str(number)))

    def save(run, step, arrays=10, value=None):
        net = N.init_network("wide_relu" if run == 5 else "classic_relu", step)
        rows = [(run, step, *r) for r in P.network_rows(net)][:arrays]
        if value is not None:
            rows[0][5][0] = value
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(str(tmp_path / "params" / f"{run}-{step}-{arrays}"))
        return net

    def start():
        read = lambda source, path, kind: source.schema(kind).parquet(str(tmp_path / path / "*"))
        return scoring.start_scoring_with_new_checkpoints(
            read(spark.readStream, "files", f"file_id bigint, image {image}"), lambda: (read(spark.read, "params", schema), runs),
            str(tmp_path / "sink"), str(tmp_path / "state"), saved=read(spark.readStream, "params", schema),
        )

    scored = lambda: {r.file_id: (r.run_id, r.step, r.path) for r in scoring.read_scores(spark, str(tmp_path / "sink")).collect()}
    add_files(0, [0, 1, 2])
    save(5, 10, arrays=7)
    query = start()
    query.processAllAvailable()
    assert scored() == {}
    save(9, 50)  # no file arrives, but the waiting ones are scored
    query.processAllAvailable()
    want = {i: (9, 50, f"{i}.png") for i in (1, 2)}
    assert scored() == want
    save(9, 60, value=float("nan"))
    add_files(1, [3])
    query.processAllAvailable()
    want[3] = (9, 50, "3.png")
    assert scored() == want
    net = save(5, 20)
    add_files(2, [4])
    _run(query)
    want[4] = (5, 20, "4.png")
    assert scored() == want
    # The last batch is run again after a stop, when a newer checkpoint is there.
    commits = tmp_path / "state" / "commits"
    last = max((f for f in commits.iterdir() if f.name.isdigit()), key=lambda f: int(f.name))
    for file in (last, last.with_name(f".{last.name}.crc")):
        file.unlink(missing_ok=True)
    save(5, 30)
    add_files(3, [5])
    _run(start())
    want[5] = (5, 30, "5.png")
    assert scored() == want
    assert scoring.read_scores(spark, str(tmp_path / "sink")).count() == 5
    from imageframe.operators.prepare import prepared_pixels

    files = spark.read.parquet(str(tmp_path / "files" / "2"))
    pix = np.frombuffer(prepared_pixels(files, 64).first().pix, np.uint8).reshape(1, 1, 32, 32) / 255
    got = scoring.read_scores(spark, str(tmp_path / "sink")).filter(F.col("file_id") == 4).first()
    assert got.prediction == N.logits(net, pix).argmax()
