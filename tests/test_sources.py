"""Feed lines read as text files, image folders, and the MLlib vector boundary."""

import tempfile

from pyspark.sql import functions as F

from inkstone.functions.pixels import from_vector, to_vector
from inkstone.plans import feed


def test_vector_round_trip(spark):
    df = spark.createDataFrame([([0.0, 0.5, 1.0],)], "v array<double>")
    back = df.select(from_vector(to_vector(F.col("v"))).alias("x")).first()["x"]
    assert back == [0.0, 0.5, 1.0]


def test_an_image_folder_gives_the_same_samples_as_its_table(spark, tmp_path, odd_dir):
    from inkstone.plans import glyphs, outputs

    table = spark.read.parquet(f"{odd_dir}/glyph_files.parquet").dropDuplicates(["path"])
    last_three = F.substring_index("path", "/", -3)
    for row in table.where("content is not null").select(last_three.alias("path"), "content").collect():
        file = tmp_path / "images" / row.path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_bytes(row.content)
    outputs.import_images(spark, str(tmp_path / "images"), str(tmp_path / "tables"))
    got = glyphs.ingest_glyph_folder(spark, str(tmp_path / "tables")).withColumn("path", last_three)
    want = glyphs.glyph_samples(table).withColumn("path", last_three)
    assert got.count() == want.count() > 0
    assert got.exceptAll(want).count() == 0
