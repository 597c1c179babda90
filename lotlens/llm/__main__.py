"""Run a corpus job by name: ``python -m lotlens.llm JOB DATA_DIR [option=value ...]``."""

import importlib
import pkgutil

from lotlens import cli, llm

names = [
    info.name for info in pkgutil.iter_modules(llm.__path__) if info.name != "__main__"
]
cli.main(
    jobs=cli.find_jobs_in_modules(
        [importlib.import_module(f"{llm.__name__}.{name}") for name in names]
    )
)
