"""What a query's operators counted while it ran."""


def shuffled_rows(df) -> int:
    """Rows written to shuffles by the last run of ``df``; a reused shuffle counts once."""
    return _shuffled(df._jdf.queryExecution().executedPlan())


def _shuffled(node) -> int:
    kind = node.getClass().getSimpleName()
    if kind == "AdaptiveSparkPlanExec":
        return _shuffled(node.executedPlan())
    if kind.endswith("QueryStageExec"):
        return _shuffled(node.plan())
    if kind == "ReusedExchangeExec":
        return 0
    own = node.metrics().apply("shuffleRecordsWritten").value() if kind == "ShuffleExchangeExec" else 0
    children = node.children()
    return own + sum(_shuffled(children.apply(i)) for i in range(children.size()))
