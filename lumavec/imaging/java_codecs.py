"""Image decoding with the Java runtime's codecs, which are available on every executor.

Spark's ``image`` data source uses the same codecs, but it only reads files, not binary columns. Each
Python worker calls them over pipes to a helper subprocess, which exits when the worker does.
"""

import os
import struct
import subprocess
import sys
import tempfile
from pathlib import Path
from types import ModuleType

import numpy as np
import pyspark

_SOURCE = Path(__file__).with_name("ImagePipe.java").read_bytes()
_JAVA_OPTIONS = (
    "-Djava.awt.headless=true",
    "-XX:+UseSerialGC",
    "-XX:TieredStopAtLevel=1",
    "-Xlog:disable",
    "-Xms16m",
)
_COMPILER_JARS = ("janino-*.jar", "commons-compiler-*.jar")
_TOO_LARGE = -1


def read_with_java(data: bytes) -> np.ndarray:
    """Decode an image to RGB pixels of shape (height, width, 3). Raises ``ValueError`` for a corrupt file."""
    # This module is deserialized again for each task, so keep the process pool in a separate module that persists.
    pool = vars(
        sys.modules.setdefault("lumavec_worker", ModuleType("lumavec_worker"))
    ).setdefault("image_pipes", [])
    try:
        process = pool.pop() if pool else _start()
        process.stdin.write(struct.pack(">xi", len(data)) + data)
        process.stdin.flush()
        width, height = struct.unpack(">ii", process.stdout.read(8))
        pixels = np.frombuffer(
            process.stdout.read(3 * width * height), np.uint8
        ).reshape(height, max(width, 0), 3)
    except (OSError, ValueError, struct.error) as error:
        raise RuntimeError(
            "the Java image decoder has stopped; the executor's log says why"
        ) from error
    pool.append(process)
    if width == _TOO_LARGE:
        raise MemoryError("the image does not fit in this machine's memory")
    if not height:
        raise ValueError("the image is damaged")
    return pixels


def _start() -> subprocess.Popen:
    """Compile and launch the decoder subprocess with Janino, the Java compiler that ships with Spark."""
    java = (
        Path(os.environ["JAVA_HOME"], "bin", "java")
        if "JAVA_HOME" in os.environ
        else "java"
    )
    spark_homes = filter(
        None, (os.environ.get("SPARK_HOME"), Path(pyspark.__file__).parent)
    )
    jars = [
        str(jar)
        for home in spark_homes
        for pattern in _COMPILER_JARS
        for jar in Path(home, "jars").glob(pattern)
    ]
    class_path = os.pathsep.join(jars) or os.environ.get("CLASSPATH", "")
    with tempfile.TemporaryFile() as source:
        source.write(_SOURCE)
        source.seek(0)
        janino_args = [
            "org.codehaus.janino.SimpleCompiler",
            f"/dev/fd/{source.fileno()}",
            "ImagePipe",
        ]
        command = [java, *_JAVA_OPTIONS, "-cp", class_path, *janino_args]
        return subprocess.Popen(
            command,
            stdin=subprocess.PIPE,
            stdout=subprocess.PIPE,
            pass_fds=[source.fileno()],
        )
