SELECT job_id, job_role, job_level, min_salary_estimate,
       quantile_cont(min_salary_estimate::DOUBLE, 0.25) OVER class AS lower_quartile,
       quantile_cont(min_salary_estimate::DOUBLE, 0.75) OVER class AS upper_quartile
FROM {{int_jobs_categorized}}
WINDOW class AS (PARTITION BY job_role, job_level)
QUALIFY greatest(lower_quartile - min_salary_estimate, min_salary_estimate - upper_quartile)
      > 1.5 * (upper_quartile - lower_quartile)
