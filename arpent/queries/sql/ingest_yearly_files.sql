WITH ${shared/records}
SELECT *, left(id_parcelle, 10) AS code_section FROM accepted
