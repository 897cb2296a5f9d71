from tapeworks.sources.landed import FEED_FRAMES


def run_stream(spark, workspace, path: str):
    writer = FEED_FRAMES.stream(spark, path).writeStream.trigger(availableNow=True)
    writer.start(
        workspace.path("out"), checkpointLocation=workspace.path("checkpoint")
    ).awaitTermination()
    return spark.read.parquet(workspace.path("out"))


def test_single_file_stream_is_repartitioned_to_default_parallelism(
    spark, sample_dir, workspace
):
    frames_df = run_stream(spark, workspace, FEED_FRAMES.path(sample_dir))
    assert len(frames_df.inputFiles()) == spark.sparkContext.defaultParallelism
    assert frames_df.count() == FEED_FRAMES.load(spark, sample_dir).count()


def test_directory_stream_does_not_shuffle(spark, sample_dir, workspace):
    FEED_FRAMES.load(spark, sample_dir).coalesce(1).write.parquet(
        workspace.path("frames")
    )
    assert len(run_stream(spark, workspace, workspace.path("frames")).inputFiles()) == 1
