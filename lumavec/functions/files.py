"""Column expressions for file paths and binary content."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from lumavec.functions.binding import ColumnOrName
from lumavec.functions.text import ascii_lower
from lumavec.imaging.formats import EXTENSIONS, SIGNATURES


def relative_path(path: ColumnOrName, base_dir: str) -> Column:
    """Return the path relative to ``base_dir``, or null if it is outside that directory."""
    prefix = base_dir.rstrip("/") + "/"
    return F.when(
        F.startswith(path, F.lit(prefix)), F.substr(path, F.lit(len(prefix) + 1))
    )


def top_folder(path: ColumnOrName, root: str) -> Column:
    """Return the name of the top-level folder under ``root`` that contains the file, or null if there is none."""
    rel_path = relative_path(path, root)
    return F.when(rel_path.contains("/"), F.substring_index(rel_path, "/", 1))


def file_extension(path: ColumnOrName) -> Column:
    """Return the lowercase file extension, or an empty string if the file name has no dot."""
    filename = F.substring_index(path, "/", -1)
    return F.when(
        filename.contains("."), ascii_lower(F.substring_index(filename, ".", -1))
    ).otherwise("")


def image_format(content: ColumnOrName) -> Column:
    """Detect ``png``, ``jpeg`` or ``bmp`` from a file's magic bytes. Returns null for anything else."""
    return F.coalesce(
        *(
            F.when(F.substring(content, 1, len(magic)) == F.lit(magic), name)
            for name, magic in SIGNATURES.items()
        )
    )


def extension_matches(path: ColumnOrName, format_name: Column) -> Column:
    """Check whether the path has a standard extension for the format. Never returns null."""
    extension = file_extension(path)
    checks = (
        F.when(format_name == name, extension.isin(*expected))
        for name, expected in EXTENSIONS.items()
    )
    return F.coalesce(*checks, F.lit(False))
