lines AS (SELECT * FROM mutation_lines),
${shared/default_rules},
${shared/pricing}
