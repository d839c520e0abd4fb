SELECT (row_number() OVER (ORDER BY job_count DESC, skill_name))::INTEGER AS skill_rank, *
FROM {{fct_skills}} QUALIFY skill_rank <= 20
