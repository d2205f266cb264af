"""Helpers for reading runtime metrics from a query's executed plan."""


def count_shuffled_rows_with_column(df, column):
    """Execute the query and count the rows written by shuffles whose schema includes ``column``."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        node_type = node.getClass().getSimpleName()
        if node_type == "ShuffleExchangeExec" and column in node.schema().fieldNames():
            total += node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "AdaptiveSparkPlanExec" or node_type.endswith("QueryStageExec"):
            stack.append(
                node.executedPlan()
                if node_type == "AdaptiveSparkPlanExec"
                else node.plan()
            )
        else:
            stack += [
                node.children().apply(index) for index in range(node.children().size())
            ]
    return total
