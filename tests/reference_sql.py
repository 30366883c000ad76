"""Jobs paired with the reference SQL that states their result."""
from feedstar.plans import jobs

AS_OF = jobs.REPORTING_DATE


def render(sql: str) -> str:
    return sql.replace("{as_of}", AS_OF)
