-- An unbroken run gives what a stopped and resumed one does.
SELECT * FROM ${resume_transfer_posting}
