"""The folders with intermediate results that jobs have left on shared storage."""

from tabcluster.sources.storage import list_dirs, shared_dir


def folders(spark):
    """(kind, unique suffix) of each folder."""
    return {tuple(name.rsplit("-", 1)) for name in list_dirs(spark, f"{shared_dir(spark)}/tabcluster")}
