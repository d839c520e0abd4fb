"""Machine learning models trained on postings: salary, roles, skills, segments and demand."""
