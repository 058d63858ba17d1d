"""tomekit: Spark jobs for labelled clinical and legal text datasets.

The package turns relational tables and long reference manuals into labelled
cases, searchable chunks, retrieval results, scored predictions and reviewed
dataset releases.  Every job is a ``DataFrame -> DataFrame`` transformation
planned by Catalyst; Python runs inside tasks only where a per-row helper is
needed (XML flattening, HTML entity decoding, user-supplied models).

Layout:
    sources    reading tables, manual files, paged exports and file corpora
    functions  column expressions shared by the jobs (cleaning, codes, keys)
    operators  the jobs themselves, grouped by domain
    plans      end-to-end jobs that take a folder of tables
    streaming  Structured Streaming versions of the stateful jobs
"""

__version__ = "0.1.0"
