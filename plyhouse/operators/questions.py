"""Answer a natural-language question by translating it to SQL, then validating and running the query.

A translator is any function from a question to SQL. ``model_translator`` builds one from a language
model; ``phrase_translator`` is rule-based and covers the common vocabulary of questions about games.
Both are untrusted: their output runs only if it passes ``validate_statement``.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator, Mapping
from typing import NamedTuple

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame

from plyhouse.errors import QuestionError
from plyhouse.operators.phrases import phrase_translator
from plyhouse.operators.sql import run_sql

Translator = Callable[[str], str]

# Describes the column encodings to the language model, which otherwise sees only column names and types.
COLUMN_NOTES = """\
games.dataset_id refers to datasets.id. A monthly dataset's name ends in YYYY-MM.
games.result is 0 if Black won, 1 for a draw and 2 if White won.
games.eco is the opening code A00 to E99, stored as 0 to 499.
games.time_control is base seconds plus 40 times the increment: UltraBullet below 30, Bullet below 180,
Blitz below 600, Rapid below 1800 and Classical from there."""

# Allowlist of logical plan nodes, in addition to plain expressions. Other Spark SQL constructs can execute
# arbitrary code or hide what a query references, as can the three forbidden functions.
_ALLOWED_NODES = """Aggregate Distinct Except Filter GlobalLimit Intersect Join LocalLimit Offset OneRowRelation Project
    Sort SubqueryAlias Union UnresolvedAlias UnresolvedAttribute UnresolvedExtractValue UnresolvedFunction
    UnresolvedHaving UnresolvedOrdinal UnresolvedRelation UnresolvedStar UnresolvedWith""".split()
_FORBIDDEN_FUNCTIONS = {"reflect", "try_reflect", "java_method"}


class Answer(NamedTuple):
    """The SQL generated for a question, and its result rows."""

    sql: str
    rows: DataFrame


def ask(
    tables: Mapping[str, DataFrame],
    question: str,
    translate: Translator = phrase_translator,
) -> Answer:
    """Answer a question over the store's tables."""
    statement = translate(question)
    return Answer(statement, validate_statement(tables, statement))


def model_translator(
    tables: Mapping[str, DataFrame], complete: Callable[[str], str], examples: int = 3
) -> Translator:
    """Build a translator that prompts ``complete`` with the table schemas, sample rows and the question."""
    table_descriptions = "\n\n".join(
        f"Table {name}({table.schema.toDDL()}), with rows such as:\n"
        + "\n".join(
            json.dumps(row.asDict(), default=str) for row in table.head(examples)
        )
        for name, table in tables.items()
    )

    def translate(question: str) -> str:
        instruction = f"Answer with one Spark SQL query and nothing else.\n{question}"
        response = complete(
            "\n\n".join([table_descriptions, COLUMN_NOTES, instruction])
        )
        code_block = re.search(
            r"```(?:sql)?(.*?)```", response, re.DOTALL | re.IGNORECASE
        )
        return (code_block[1] if code_block else response).strip().rstrip(";")

    return translate


def validate_statement(tables: Mapping[str, DataFrame], statement: str) -> DataFrame:
    """Check that the statement is a single valid query reading only ``tables``, and return its lazy DataFrame.

    The statement is parsed first because ``spark.sql`` executes commands eagerly.
    """
    spark = next(iter(tables.values())).sparkSession
    try:
        nodes = list(
            _walk_plan(
                spark._jsparkSession.sessionState().sqlParser().parseQuery(statement)
            )
        )
        aliases = {
            node["identifier"]["name"].lower()
            for node in nodes
            if node["kind"] == "SubqueryAlias"
        }
        local_aliases = {
            alias
            for alias in aliases
            if alias.isidentifier() and not spark.catalog.tableExists(alias)
        }
        allowed_tables = local_aliases | tables.keys()
        for node in nodes:
            if violation := _find_violation(node, allowed_tables):
                raise QuestionError(f"The SQL may not use {violation}:\n{statement}")
        return run_sql(tables, statement)
    except AnalysisException as error:
        raise QuestionError(
            f"The SQL is not a valid query: {error.getMessage()}\n{statement}"
        ) from error


def _find_violation(node: dict, allowed_tables: set[str]) -> str | None:
    """Describe a plan node's violation, or return None. Spark serializes multipart names as ``[a, b]``."""
    if (
        node["kind"] == "UnresolvedRelation"
        and node["multipartIdentifier"][1:-1].lower() not in allowed_tables
    ):
        return f"the table {node['multipartIdentifier']}"
    if node["kind"] == "UnresolvedFunction" and _FORBIDDEN_FUNCTIONS & set(
        node["nameParts"][1:-1].lower().split(", ")
    ):
        return f"the function {node['nameParts']}"
    is_expression = node["class"].startswith(
        "org.apache.spark.sql.catalyst.expressions."
    )
    return None if is_expression or node["kind"] in _ALLOWED_NODES else node["kind"]


def _walk_plan(plan) -> Iterator[dict]:
    stack = [json.loads(plan.toJSON())]
    while stack:
        item = stack.pop()
        if isinstance(item, dict) and "class" in item:
            yield {**item, "kind": item["class"].rpartition(".")[2]}
        if isinstance(item, dict | list):
            stack.extend(item.values() if isinstance(item, dict) else item)
