"""Read-only SQL on the published staging views and marts.

This guards against mistakes and prevents queries from reading the unmasked source files. It is not
a substitute for access controls on the storage or on any metastore attached to the cluster.
"""

import re
from contextlib import suppress

from py4j.java_gateway import JavaObject
from pyspark.errors import ParseException
from pyspark.sql import DataFrame, SparkSession

from marquee.operators.staging import StagingViews
from marquee.plans.warehouse import Warehouse, register_relations

# Plan node name prefixes of Spark's read-only metadata commands.
METADATA_COMMANDS = ("Describe", "Show")

# Matches where a query can begin: at the start of the statement, or after EXPLAIN and its modes.
QUERY_START_PATTERN = re.compile(
    r"^|\b(EXPLAIN|FORMATTED|EXTENDED|CODEGEN|COST)\b", re.IGNORECASE
)

# Matches plan nodes that run a script or call arbitrary Java methods.
EXTERNAL_CODE_PATTERN = re.compile(
    r'"class":"[\w.]+\.(ScriptTransformation|CallMethodViaReflection)"'
)


class UnsafeStatementError(ValueError):
    """Raised when a statement could have side effects."""


class AnalystSession:
    """A read-only session without the caller's temporary views and with SQL on files disabled.

    Analysts can only query the relations registered in `spark`.
    """

    def __init__(self, parent: SparkSession):
        self.spark = parent.newSession()
        for name, value in parent.conf.getAll.items():
            if parent.conf.isModifiable(name):
                self.spark.conf.set(name, value)
        self.spark.conf.set("spark.sql.runSQLOnFiles", "false")

    def query(self, statement: str) -> DataFrame:
        """Run a query, a SHOW or DESCRIBE command, or an EXPLAIN of one of those.

        Spark's parser determines the statement type and reports any syntax errors.
        """
        plan = self._parse(statement)
        if plan.nodeName() == "DescribeQueryCommand":
            self._refuse_outside_code(plan.plan())
        elif self._is_query(statement):
            self._refuse_outside_code(plan)
        elif not plan.nodeName().startswith(METADATA_COMMANDS):
            raise UnsafeStatementError(
                "only queries, SHOW, DESCRIBE and EXPLAIN of those are allowed"
            )
        return self.spark.sql(statement)

    def _parse(self, statement: str) -> JavaObject:
        """Parse the statement into a logical plan, unwrapping any EXPLAIN commands."""
        plan = self.spark._jsparkSession.sessionState().sqlParser().parsePlan(statement)
        while plan.nodeName() == "ExplainCommand":
            plan = plan.logicalPlan()
        return plan

    def _is_query(self, statement: str) -> bool:
        """Check whether the statement parses under DESCRIBE QUERY, which accepts only queries.

        Checking the plan's root node is not enough: WITH or FROM can also introduce an INSERT.
        """
        for start in (match.end() for match in QUERY_START_PATTERN.finditer(statement)):
            with suppress(ParseException):
                plan = self._parse(
                    f"{statement[:start]} DESCRIBE QUERY {statement[start:]}"
                )
                if plan.nodeName() == "DescribeQueryCommand":
                    return True
        return False

    def _refuse_outside_code(self, plan: JavaObject) -> None:
        dataset_cls = self.spark._jvm.org.apache.spark.sql.classic.Dataset
        analyzed = (
            dataset_cls.ofRows(self.spark._jsparkSession, plan)
            .queryExecution()
            .analyzed()
        )
        if EXTERNAL_CODE_PATTERN.search(analyzed.toJSON()):
            raise UnsafeStatementError("queries may not run scripts or Java methods")


def run_query(warehouse: Warehouse, statement: str) -> DataFrame:
    """Run an analyst's query on a warehouse's current views and marts."""
    session = AnalystSession(warehouse.spark)
    analyst_warehouse = Warehouse(session.spark, warehouse.path)
    register_relations(
        StagingViews(analyst_warehouse.raw.snapshot()),
        analyst_warehouse.analytics.snapshot(),
    )
    return session.query(statement)
