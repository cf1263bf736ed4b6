"""Apache Spark pipelines that process raw tables and documents, then train and evaluate models.

``functions`` contains column expressions, ``operators`` DataFrame transformations, ``sources``
readers, writers and stores, ``ml`` model stages and evaluation, ``plans`` the batch jobs that
compose them, and ``streaming`` the streaming versions of those jobs.
"""

__version__ = "0.1.0"
