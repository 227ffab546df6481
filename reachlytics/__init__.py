"""Campaign analytics over marketing contact logs, as composable Spark DataFrame jobs.

``operators`` holds DataFrame -> DataFrame transformations, ``sources`` the
readers, sinks and the shared job folder, ``functions`` shared column
expressions, ``plans`` ready-to-run jobs over a folder of stored tables and
``streaming`` the incremental versions of those jobs.
"""

__version__ = "0.1.0"
