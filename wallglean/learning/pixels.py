"""Decode a binary image column on the executors.

Spark's image data source only reads files, and opening a file costs more than decoding a small image. The Java UDF in
`DecodeImage.java` passes the column's bytes to the same decoder, ImageIO.
"""

from __future__ import annotations

import tempfile
from functools import cache
from importlib import resources
from pathlib import Path
from zipfile import ZipFile

from py4j.java_gateway import JavaObject
from pyspark import SparkContext, SparkFiles
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import call_function

from wallglean.schemas import BINARY, INT, struct_of

_UDF_NAME = "wallglean_decode_image"
_IMAGE_SCHEMA = struct_of(height=INT, width=INT, data=BINARY)


def decode_image(spark: SparkSession, content: Column) -> Column:
    """Decode `content` into a struct of `height`, `width` and `data`, or null if decoding fails.

    `data` holds the pixels in row-major order: three bytes per pixel (BGR), or one for greyscale images.
    """
    _register_decoder(spark)
    return call_function(_UDF_NAME, content)


@cache
def _register_decoder(spark: SparkSession) -> None:
    decoder, jar_uri = _build_decoder(spark.sparkContext)
    spark.sql(f"ADD JAR '{jar_uri}'")
    # `registerJavaFunction` needs the class's generic type parameters, which Janino does not record.
    spark._jsparkSession.udf().register(
        _UDF_NAME, decoder, spark._jsparkSession.parseDataType(_IMAGE_SCHEMA.json())
    )


@cache
def _build_decoder(context: SparkContext) -> tuple[JavaObject, str]:
    """Compile the UDF and return an instance and its JAR URI. Spark deletes the JAR on application shutdown.

    Uses Janino because, unlike a JDK, it ships with Spark.
    """
    compiler = context._jvm.org.codehaus.janino.SimpleCompiler()
    compiler.cook(resources.files(__package__).joinpath("DecodeImage.java").read_text())
    jar_path = Path(
        tempfile.mkdtemp(dir=SparkFiles.getRootDirectory()), "wallglean-decoder.jar"
    )
    with ZipFile(jar_path, "w") as jar:
        for class_name, bytecode in compiler.getBytecodes().items():
            jar.writestr(f"{class_name.replace('.', '/')}.class", bytecode)
    return (
        compiler.getClassLoader()
        .loadClass("wallglean.learning.DecodeImage")
        .newInstance(),
        jar_path.as_uri(),
    )
