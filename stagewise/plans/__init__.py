"""The models and reports: opportunity model, pair model, their joint and
incremental refresh, reports over the raw tables, the stage Markov chain and
the loss-risk model. Reference SQL for reports with a fully stated result
sits beside them as ``*.sql`` files."""
