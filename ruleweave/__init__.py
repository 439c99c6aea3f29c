"""ruleweave: a PySpark engine that enriches transactions and applies business rules to them.

Messages from transaction topics are decoded, joined to customer profiles and a merchant-category
dimension, tested against an ordered list of declarative rules, and turned into one decision per
message.  Everything runs as DataFrame and Structured Streaming work, so the same functions serve
batch tables and live streams.

Subpackages:

* ``sources``   - readers for topics, profiles, the category dimension, rule documents and files.
* ``functions`` - column derivations (JSON payload decoding, money parsing, keys, decision text).
* ``operators`` - DataFrame-to-DataFrame steps: decoding, enrichment, predicates, matching, decisions.
* ``plans``     - whole jobs and reports built from the operators.
* ``streaming`` - the continuous decision job and running rule counts.
"""

from ruleweave.session import build_session, work_path

__all__ = ["build_session", "work_path"]
