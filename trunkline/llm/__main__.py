from trunkline.cli import main
from trunkline.llm import jobs

main(modules=[jobs])
