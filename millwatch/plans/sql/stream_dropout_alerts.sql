-- uses: dropout_sweeps
FROM dropout_sweeps
