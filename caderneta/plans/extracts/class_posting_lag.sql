SELECT *, max(last_lesson) OVER () AS chain_last_lesson FROM ${last_lesson_per_class}
