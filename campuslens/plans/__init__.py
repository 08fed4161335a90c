"""Jobs that read a table folder and run one report or a whole scheduled run."""
