"""sentiscope: measure opinion in collections and streams of short social posts with Spark.

The library cleans and filters posts, scores them against a user-supplied sentiment
lexicon, keeps scored posts in partitioned archives and answers keyword, topic,
author, token and time questions over them, in batch and in Structured Streaming.
"""

__all__ = ["session", "schemas"]


def _ship_with_tasks() -> None:
    """Send this package's functions to Python workers by value.

    Pandas UDFs and stateful stream functions then run on executors where the
    package is not installed.
    """
    import sys

    try:
        from pyspark import cloudpickle
    except ImportError:
        return
    cloudpickle.register_pickle_by_value(sys.modules[__name__])


_ship_with_tasks()
